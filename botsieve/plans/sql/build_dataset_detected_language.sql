-- The training rows when every post is tagged with its guess.
WITH retagged AS MATERIALIZED (
    SELECT * EXCLUDE (lang, guess, hits), guess AS lang
    FROM posts JOIN ${language_by_stop_words} USING (post_id)
)
SELECT * FROM (WITH posts AS (FROM retagged) FROM ${build_account_dataset})
