-- Share of labelled rows in the largest class.
WITH c AS (SELECT status, count(*) AS n FROM posts WHERE status IS NOT NULL GROUP BY status)
SELECT coalesce(max(n)::DOUBLE / nullif(sum(n), 0), 0.0) AS majority_class_proportion,
       coalesce(sum(n), 0)::BIGINT AS labelled_rows,
       count(*)::BIGINT AS n_labels
FROM c
