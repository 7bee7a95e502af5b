-- Per-label metrics plus accuracy, macro and weighted averages.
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
tot AS (SELECT sum(n_actual) AS n, sum(correct) AS c FROM metrics)
SELECT label, precision, recall, f1, n_actual::BIGINT AS support FROM metrics
UNION ALL SELECT 'accuracy', c::DOUBLE / n, c::DOUBLE / n, c::DOUBLE / n, n::BIGINT FROM tot
UNION ALL SELECT 'macro avg', (SELECT avg(precision) FROM metrics), (SELECT avg(recall) FROM metrics),
                 (SELECT avg(f1) FROM metrics), n::BIGINT FROM tot
UNION ALL SELECT 'weighted avg', (SELECT sum(precision * n_actual) FROM metrics) / n,
                 (SELECT sum(recall * n_actual) FROM metrics) / n,
                 (SELECT sum(f1 * n_actual) FROM metrics) / n, n::BIGINT FROM tot
