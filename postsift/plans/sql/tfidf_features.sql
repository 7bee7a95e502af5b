-- Sublinear, L2-normalized TF-IDF of each distinct request item over the model vocabulary.
WITH items AS (
  SELECT DISTINCT ON (request_id, item_no) request_id, item_no, coalesce(text, '') AS text FROM score_requests
),
tokens AS (
  SELECT request_id, item_no,
         regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]{2,}') AS t
  FROM items
),
occ AS (
  SELECT request_id, item_no, unnest(t) AS term FROM tokens
  UNION ALL
  SELECT request_id, item_no, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM tokens WHERE len(t) >= 2
),
tf AS (
  SELECT o.request_id, o.item_no, v.term_id, v.idf, count(*) AS tf
  FROM occ o JOIN model_vocab v ON v.term = o.term
  GROUP BY o.request_id, o.item_no, v.term_id, v.idf
),
raw AS (SELECT request_id, item_no, term_id, (1 + ln(tf)) * idf AS raw FROM tf)
SELECT request_id, item_no, term_id,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id, item_no)) AS value
FROM raw
