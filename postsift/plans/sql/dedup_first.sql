-- The earliest post of each cleaned text.
WITH c AS (
  SELECT row_id, status AS label,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(replace(regexp_replace(coalesce(statement, ''), '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))),
      'http[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'),
      '@[\p{L}\p{N}_]+', ' ', 'g'),
      '#[\p{L}\p{N}_]+', ' ', 'g'),
      '[^a-z0-9.,!?''"-]+', ' ', 'g')) AS text
  FROM posts
)
SELECT row_id, text, label FROM (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY row_id) AS rn FROM c
) WHERE rn = 1
