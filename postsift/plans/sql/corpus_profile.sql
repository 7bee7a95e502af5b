-- Basic profile of the raw corpus (statement as text, status as label).
SELECT
  count(*)::BIGINT AS num_rows,
  6::INTEGER AS num_cols,
  count(*) FILTER (WHERE statement IS NULL)::BIGINT AS missing_text,
  count(*) FILTER (WHERE status IS NULL)::BIGINT AS missing_label,
  count(*) FILTER (WHERE statement IS NOT NULL
      AND regexp_replace(statement, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') = '')::BIGINT
    AS empty_after_strip,
  count(DISTINCT status)::BIGINT AS nunique_labels
FROM posts
