-- Distinct labels numbered from 0 in code-point order.
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
FROM (SELECT DISTINCT status AS label FROM posts WHERE status IS NOT NULL)
