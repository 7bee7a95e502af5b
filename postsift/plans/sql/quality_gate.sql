-- Accuracy and macro F1 against the 0.70 thresholds.
WITH pairs AS (
  SELECT DISTINCT ON (request_id, item_no) request_id, item_no, model_version,
         reviewed_label AS actual, served_label AS predicted
  FROM score_requests
  WHERE served_label IS NOT NULL AND reviewed_label IS NOT NULL
),
labels AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs),
per_label AS (
  SELECT l.label,
         (SELECT count(*) FROM pairs p WHERE p.actual = l.label AND p.predicted = l.label) AS correct,
         (SELECT count(*) FROM pairs p WHERE p.actual = l.label) AS n_actual,
         (SELECT count(*) FROM pairs p WHERE p.predicted = l.label) AS n_pred
  FROM labels l
),
metrics AS (
  SELECT label, correct, n_actual, n_pred,
         CASE WHEN n_pred = 0 THEN 0.0 ELSE correct::DOUBLE / n_pred END AS precision,
         CASE WHEN n_actual = 0 THEN 0.0 ELSE correct::DOUBLE / n_actual END AS recall,
         CASE WHEN n_actual + n_pred = 0 THEN 0.0 ELSE 2.0 * correct / (n_actual + n_pred) END AS f1
  FROM per_label
),
acc AS (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) END AS a FROM pairs),
mf AS (SELECT coalesce(avg(f1), 0.0) AS m FROM metrics)
SELECT a::DOUBLE AS accuracy, m::DOUBLE AS macro_f1, coalesce(a >= 0.7 AND m >= 0.7, false) AS passed FROM acc, mf
