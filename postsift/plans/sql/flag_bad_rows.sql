-- Per row: does it break a validation rule.
WITH t AS (
  SELECT row_id, statement, status,
         len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+')) AS n,
         count(*) OVER (PARTITION BY statement) AS n_text
  FROM posts
)
SELECT row_id,
       (statement IS NULL
        OR regexp_replace(statement, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') = ''
        OR status IS NULL OR n < 2 OR n > 200 OR n_text > 1) AS is_bad
FROM t
