-- Busy accounts scored from 130 posts and from 200.
WITH shallow AS (
    WITH accounts AS MATERIALIZED (SELECT account_id AS row_key, * FROM ${account_features:130})
    FROM accounts JOIN ${forest_verdicts} USING (row_key)
), deep AS (
    WITH accounts AS MATERIALIZED (SELECT account_id AS row_key, * FROM ${account_features:200})
    FROM accounts JOIN ${forest_verdicts} USING (row_key)
)
SELECT account_id, n_posts,
       s.retweets AS retweets_130, d.retweets AS retweets_200,
       s.with_url AS with_url_130, d.with_url AS with_url_200,
       s.with_mention AS with_mention_130, d.with_mention AS with_mention_200,
       s.avg_cosine AS avg_cosine_130, d.avg_cosine AS avg_cosine_200,
       s.p_human AS p_human_130, d.p_human AS p_human_200,
       coalesce((s.p_human > 0.5) <> (d.p_human > 0.5), false) AS verdict_changed
FROM shallow s JOIN deep d USING (account_id) JOIN ${lifetime_rates} USING (account_id)
WHERE n_posts > 130
