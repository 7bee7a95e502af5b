-- Classes with fewer than two rows.
SELECT status AS label, count(*)::BIGINT AS count
FROM posts WHERE status IS NOT NULL GROUP BY status HAVING count(*) < 2 ORDER BY label
