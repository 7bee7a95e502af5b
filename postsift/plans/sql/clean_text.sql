-- The training cleaner.  DuckDB lower-cases U+0130 to a plain i, so it is
-- first replaced by i + U+0307, the full Unicode lower case.
SELECT row_id,
  trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(replace(regexp_replace(coalesce(statement, ''), '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))),
      'http[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|www\.[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'),
      '@[\p{L}\p{N}_]+', ' ', 'g'),
      '#[\p{L}\p{N}_]+', ' ', 'g'),
      '[^a-z0-9.,!?''"-]+', ' ', 'g')) AS clean
FROM posts
