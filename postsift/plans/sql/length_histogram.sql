-- Forty equal-width token-count bins from min to max, empty bins included.
WITH t AS (
  SELECT len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+'))::BIGINT AS x
  FROM posts
),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM t),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 20 ELSE least((t.x - b.lo) * 40 // (b.hi - b.lo), 39) END AS bin
  FROM t, b
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT range::INTEGER AS bin FROM range(40))
SELECT g.bin::INTEGER AS bin,
       CASE WHEN b.hi = b.lo THEN b.lo - 0.5 + g.bin * 1.0 / 40
            ELSE b.lo + g.bin * (b.hi - b.lo)::DOUBLE / 40 END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo - 0.5 + (g.bin + 1) * 1.0 / 40
            ELSE b.lo + (g.bin + 1) * (b.hi - b.lo)::DOUBLE / 40 END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
ORDER BY bin
