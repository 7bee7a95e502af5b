-- Per model version: pairs, accuracy, macro and weighted F1, gate.
WITH pairs AS (
  SELECT DISTINCT ON (request_id, item_no) request_id, item_no, model_version,
         reviewed_label AS actual, served_label AS predicted
  FROM score_requests
  WHERE served_label IS NOT NULL AND reviewed_label IS NOT NULL
),
labels AS (SELECT model_version, actual AS label FROM pairs UNION SELECT model_version, predicted FROM pairs),
per_label AS (
  SELECT l.model_version, l.label,
    (SELECT count(*) FROM pairs p WHERE p.model_version = l.model_version AND p.actual = l.label AND p.predicted = l.label) AS correct,
    (SELECT count(*) FROM pairs p WHERE p.model_version = l.model_version AND p.actual = l.label) AS n_actual,
    (SELECT count(*) FROM pairs p WHERE p.model_version = l.model_version AND p.predicted = l.label) AS n_pred
  FROM labels l
),
m AS (SELECT *, CASE WHEN n_actual + n_pred = 0 THEN 0.0 ELSE 2.0 * correct / (n_actual + n_pred) END AS f1 FROM per_label),
v AS (
  SELECT model_version, sum(n_actual) AS rows, sum(correct)::DOUBLE / sum(n_actual) AS accuracy,
         avg(f1) AS macro_f1, sum(f1 * n_actual) / sum(n_actual) AS weighted_f1
  FROM m GROUP BY model_version
)
SELECT model_version, rows::BIGINT AS rows, accuracy::DOUBLE AS accuracy, macro_f1::DOUBLE AS macro_f1,
       weighted_f1::DOUBLE AS weighted_f1, (accuracy >= 0.7 AND macro_f1 >= 0.7) AS passed
FROM v ORDER BY model_version
