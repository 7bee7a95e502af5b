-- Rows whose text repeats and rows whose (text, label) pair repeats; nulls equal each other.
WITH p AS (SELECT statement, status, count(*) AS n_pair FROM posts GROUP BY statement, status),
q AS (SELECT *, sum(n_pair) OVER (PARTITION BY statement) AS n_text FROM p)
SELECT coalesce(sum(n_pair) FILTER (WHERE n_text > 1), 0)::BIGINT AS duplicate_text_rows,
       coalesce(sum(n_pair) FILTER (WHERE n_pair > 1), 0)::BIGINT AS duplicate_text_label_rows
FROM q
