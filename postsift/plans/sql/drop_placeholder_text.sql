-- Posts whose stripped, lower-cased text is not empty or a placeholder word.
SELECT row_id, statement, status, source, author_id, posted_at
FROM posts
WHERE lower(regexp_replace(coalesce(statement, ''),
      '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g'))
      NOT IN ('', 'nan', 'none', 'null')
