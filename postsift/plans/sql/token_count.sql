-- White-space token count of each raw post.
SELECT row_id,
       len(regexp_extract_all(coalesce(statement, ''), '[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+'))::INTEGER AS n_tokens
FROM posts
