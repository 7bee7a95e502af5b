-- Per row: repeated text, repeated (text, label) pair; nulls equal each other.
SELECT row_id,
       count(*) OVER (PARTITION BY statement) > 1 AS dup_text,
       count(*) OVER (PARTITION BY statement, status) > 1 AS dup_pair
FROM posts
