-- The text input of the scoring table, null as ''.
SELECT coalesce(text, '') AS text FROM score_requests
