-- Lower-cased word unigrams and bigrams per post with counts.
WITH tokens AS (
  SELECT row_id, regexp_extract_all(lower(replace(coalesce(statement, ''), 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]{2,}') AS t
  FROM posts
),
terms AS (
  SELECT row_id, unnest(t) AS term, 1 AS n FROM tokens
  UNION ALL
  SELECT row_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term, 2 AS n
  FROM tokens WHERE len(t) >= 2
)
SELECT row_id, term, n::INTEGER AS n, count(*)::BIGINT AS count FROM terms GROUP BY row_id, term, n
