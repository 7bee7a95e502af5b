-- The posts with statement bound as text and status as label.
SELECT row_id, statement AS text, status AS label, source, author_id, posted_at FROM posts
