-- Every word of the training texts with its stem and its uses.
WITH words AS MATERIALIZED (
    SELECT unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word
    FROM (SELECT unnest([description, tweet_text]) AS text FROM account_rows)
)
SELECT word, stem, count(*) AS n_uses
FROM words JOIN ${porter_stems} USING (word)
GROUP BY word, stem
