-- The age and the stemmed clean description of each current account.
WITH texts AS (SELECT account_id AS text_key, description AS text FROM ${clean_descriptions})
SELECT account_id, (DATE '2024-01-01' - created_at::DATE)::INTEGER AS age_days,
       stemmed AS description_stems
FROM ${current_profiles} JOIN ${stemmed_texts} ON account_id = text_key
