-- The ASCII pieces of the stemmed texts that are no English stop words.
SELECT line_no, id,
       [token FOR token IN regexp_extract_all(description, '[a-z0-9]+')
        IF NOT list_contains(stops, token)] AS description_tokens,
       [token FOR token IN regexp_extract_all(tweet_text, '[a-z0-9]+')
        IF NOT list_contains(stops, token)] AS post_tokens
FROM (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE lang = 'en') AS stops
    FROM ${stemmed_account_text}
)
