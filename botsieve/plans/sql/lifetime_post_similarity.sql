-- The mean cosine over all pairs of a timeline that is as deep as can be.
WITH texts AS (
    SELECT account_id, count(DISTINCT cleaned) FILTER (is_english) AS n_distinct_texts
    FROM ${post_marks} JOIN ${clean_post_text} USING (post_id)
    GROUP BY account_id
)
SELECT account_id, n_texts, n_distinct_texts, n_pairs, avg_cosine
FROM ${avg_post_similarity:2147483647} JOIN texts USING (account_id)
