-- The first 2000 posts that break a validation rule, in row order.
WITH t AS (
  SELECT *,
         len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+')) AS n,
         count(*) OVER (PARTITION BY statement) AS n_text
  FROM posts
)
SELECT row_id, statement, status, source, author_id, posted_at FROM t
WHERE statement IS NULL
   OR regexp_replace(statement, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') = ''
   OR status IS NULL OR n < 2 OR n > 200 OR n_text > 1
ORDER BY row_id
LIMIT 2000
