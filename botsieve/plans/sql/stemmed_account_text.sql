-- Both texts of every line, stemmed.
WITH descriptions AS (
    WITH texts AS (SELECT line_no AS text_key, description AS text FROM account_rows)
    SELECT text_key AS line_no, stemmed AS description FROM ${stemmed_texts}
), post_texts AS (
    WITH texts AS (SELECT line_no AS text_key, tweet_text AS text FROM account_rows)
    SELECT text_key AS line_no, stemmed AS tweet_text FROM ${stemmed_texts}
)
SELECT *
FROM (SELECT line_no, id FROM account_rows)
JOIN descriptions USING (line_no) JOIN post_texts USING (line_no)
