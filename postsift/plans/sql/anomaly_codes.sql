-- The anomaly codes the corpus triggers, in their fixed order.
WITH t AS (
  SELECT statement, status,
         len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+')) AS n
  FROM posts
),
basics AS (
  SELECT count(*) FILTER (WHERE statement IS NULL OR regexp_replace(statement,
           '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') = '') AS n_empty,
         count(*) FILTER (WHERE status IS NULL) AS n_missing,
         count(DISTINCT status) AS n_labels,
         count(*) FILTER (WHERE n < 2) AS too_short,
         count(*) FILTER (WHERE n > 200) AS too_long
  FROM t
),
unknown AS (SELECT count(DISTINCT status) AS n_unknown FROM posts
            WHERE status IS NOT NULL AND status NOT IN (SELECT label FROM label_catalog)),
p AS (SELECT statement, status, count(*) AS n_pair FROM posts GROUP BY statement, status),
q AS (SELECT *, sum(n_pair) OVER (PARTITION BY statement) AS n_text FROM p),
dups AS (SELECT coalesce(sum(n_pair) FILTER (WHERE n_text > 1), 0) AS dup_text,
                coalesce(sum(n_pair) FILTER (WHERE n_pair > 1), 0) AS dup_pair FROM q),
c AS (SELECT status, count(*) AS k FROM posts WHERE status IS NOT NULL GROUP BY status),
bal AS (SELECT coalesce(max(k)::DOUBLE / nullif(sum(k), 0), 0.0) AS share FROM c),
codes AS (
  SELECT 1 AS position, 'empty_text' AS code, n_empty > 0 AS fires FROM basics
  UNION ALL SELECT 2, 'missing_label', n_missing > 0 FROM basics
  UNION ALL SELECT 3, 'too_few_classes', n_labels < 5 FROM basics
  UNION ALL SELECT 4, 'unknown_labels', n_unknown > 0 FROM unknown
  UNION ALL SELECT 5, 'duplicate_text', dup_text > 0 FROM dups
  UNION ALL SELECT 6, 'duplicate_text_label', dup_pair > 0 FROM dups
  UNION ALL SELECT 7, 'too_short_text', too_short > 0 FROM basics
  UNION ALL SELECT 8, 'too_long_text', too_long > 0 FROM basics
  UNION ALL SELECT 9, 'class_imbalance_gt_60pct', share >= 0.6 AND n_labels >= 2 FROM bal, basics
)
SELECT position::INTEGER AS position, code FROM codes WHERE fires ORDER BY position
