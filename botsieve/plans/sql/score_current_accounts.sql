-- The forest's answer for every current account.
WITH accounts AS MATERIALIZED (SELECT account_id AS row_key, * FROM ${account_features:200})
SELECT account_id, screen_name, p_human, verdict
FROM accounts JOIN ${forest_verdicts} USING (row_key)
