-- Posts that carry a label.
SELECT row_id, statement, status, source, author_id, posted_at FROM posts WHERE status IS NOT NULL
