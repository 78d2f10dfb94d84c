-- The mean cosine over all pairs of each timeline.
WITH texts AS (
    SELECT account_id, count(*) FILTER (is_english) AS n_texts FROM ${timeline} GROUP BY account_id
), pairs AS (
    SELECT account_id, count(*) AS n_pairs, avg(cosine) AS avg_cosine
    FROM ${timeline_post_pairs} GROUP BY account_id
)
SELECT account_id, n_texts, coalesce(n_pairs, 0) AS n_pairs, coalesce(avg_cosine, 0) AS avg_cosine
FROM texts LEFT JOIN pairs USING (account_id)
