-- Label ids from the catalog dictionary for every post.
WITH d AS (
  SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
  FROM (SELECT DISTINCT label FROM label_catalog)
)
SELECT p.row_id, p.status AS label, d.label_id FROM posts p LEFT JOIN d ON p.status = d.label
