-- Labelled posts of classes with at least two rows.
WITH c AS (SELECT status, count(*) AS n FROM posts WHERE status IS NOT NULL GROUP BY status)
SELECT p.row_id, p.status AS label FROM posts p JOIN c USING (status) WHERE c.n >= 2
