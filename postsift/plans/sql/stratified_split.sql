-- Exact-quota split of the raw labelled posts (classes with 2+ rows), null text as ''.
WITH sizes AS (SELECT status AS label, count(*) AS n FROM posts WHERE status IS NOT NULL GROUP BY status),
kept AS (SELECT p.row_id, coalesce(p.statement, '') AS text, p.status AS label
         FROM posts p JOIN sizes s ON p.status = s.label WHERE s.n >= 2),
s1 AS (SELECT label, n, sum(n) OVER () AS total FROM sizes WHERE n >= 2),
s1k AS (SELECT *, total - ceil(0.2 * total)::BIGINT AS keep_total FROM s1),
s1r AS (SELECT *, (n * keep_total) // total AS base, (n * keep_total) % total AS rem FROM s1k),
s1p AS (SELECT *, keep_total - sum(base) OVER () AS leftover,
               row_number() OVER (ORDER BY rem DESC, label) AS pos FROM s1r),
s2 AS (SELECT label, n, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS keep1 FROM s1p),
s2t AS (SELECT *, sum(keep1) OVER () AS total FROM s2),
s2k AS (SELECT *, total - ceil(0.1 * total)::BIGINT AS keep_total FROM s2t),
s2r AS (SELECT *, (keep1 * keep_total) // total AS base, (keep1 * keep_total) % total AS rem FROM s2k),
s2p AS (SELECT *, keep_total - sum(base) OVER () AS leftover,
               row_number() OVER (ORDER BY rem DESC, label) AS pos FROM s2r),
quota AS (SELECT label, keep1, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS n_train FROM s2p),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.label ORDER BY md5('42:' || k.text), k.row_id) - 1 AS r
  FROM kept k
),
rows AS (
  SELECT r.row_id, r.text, r.label, NULL AS label_id,
         CASE WHEN r.r < q.n_train THEN 'train' WHEN r.r < q.keep1 THEN 'val' ELSE 'test' END AS split
  FROM ranked r JOIN quota q USING (label)
)
SELECT row_id, label, split FROM rows
