-- Rows under 2 and over 200 tokens.
WITH t AS (
  SELECT len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+')) AS n
  FROM posts
)
SELECT count(*) FILTER (WHERE n < 2)::BIGINT AS too_short,
       count(*) FILTER (WHERE n > 200)::BIGINT AS too_long
FROM t
