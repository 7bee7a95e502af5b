-- The fallback cleaner: delete U+200B, collapse white space, strip.
SELECT row_id,
  trim(regexp_replace(replace(coalesce(statement, ''), chr(8203), ''),
       '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g')) AS clean
FROM posts
