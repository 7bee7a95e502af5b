-- Token-count statistics; tokens are maximal runs of non-white-space characters.
WITH t AS (
  SELECT len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+')) AS n
  FROM posts
)
SELECT min(n)::INTEGER AS min,
       quantile_cont(n, 0.25)::DOUBLE AS p25,
       quantile_cont(n, 0.5)::DOUBLE AS median,
       quantile_cont(n, 0.75)::DOUBLE AS p75,
       max(n)::INTEGER AS max,
       avg(n)::DOUBLE AS mean,
       stddev_pop(n)::DOUBLE AS std
FROM t
