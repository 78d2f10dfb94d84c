-- The English originals of each timeline as one text, newest first.
SELECT account_id, count(*) FILTER (is_english) AS n_texts,
       coalesce(string_agg(squeezed, ' ' ORDER BY recency)
                FILTER (is_english AND squeezed <> ''), '') AS tweet_text
FROM ${timeline} JOIN ${clean_post_text} USING (post_id)
GROUP BY account_id
