-- The forest's answer for every line of the training file.
WITH accounts AS MATERIALIZED (SELECT line_no AS row_key, * FROM ${typed_account_rows})
SELECT line_no, id, p_human, verdict FROM accounts JOIN ${forest_verdicts} USING (row_key)
