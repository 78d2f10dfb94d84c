-- Each account's first line, typed, if that line has a valid label.
SELECT * EXCLUDE (line_no)
FROM ${typed_account_rows}
JOIN (SELECT line_no, description, tweet_text FROM ${dedupe_account_rows}) USING (line_no)
WHERE account_type IN ('bot', 'human')
