-- Balanced class weights of the training rows.
WITH cleaned AS (
  SELECT row_id, status AS label,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(replace(regexp_replace(coalesce(statement, ''), '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))),
      'http[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'),
      '@[\p{L}\p{N}_]+', ' ', 'g'),
      '#[\p{L}\p{N}_]+', ' ', 'g'),
      '[^a-z0-9.,!?''"-]+', ' ', 'g')) AS text
  FROM posts
),
staged AS (
  SELECT *, CASE WHEN lower(regexp_replace(text, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g'))
                      IN ('', 'nan', 'none', 'null') THEN 1
                 WHEN label IS NULL THEN 2 ELSE 0 END AS stage
  FROM cleaned
),
deduped AS (
  SELECT row_id, text, label FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY row_id) AS rn FROM staged WHERE stage = 0
  ) WHERE rn = 1
),
dict AS (
  SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
  FROM (SELECT DISTINCT label FROM deduped)
),
sizes AS (SELECT label, count(*) AS n FROM deduped GROUP BY label),
kept AS (SELECT d.* FROM deduped d JOIN sizes s USING (label) WHERE s.n >= 2),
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
  SELECT r.row_id, r.text, r.label, d.label_id,
         CASE WHEN r.r < q.n_train THEN 'train' WHEN r.r < q.keep1 THEN 'val' ELSE 'test' END AS split
  FROM ranked r JOIN quota q USING (label) JOIN dict d USING (label)
),
train AS (SELECT label, label_id, count(*) AS n FROM rows WHERE split IN ('train', 'val') GROUP BY label, label_id)
SELECT label, label_id, n::BIGINT AS count, (sum(n) OVER ())::DOUBLE / (count(*) OVER () * n) AS weight FROM train
