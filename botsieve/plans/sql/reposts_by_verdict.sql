-- Each reposted author's reposts and reposters, by the verdicts of those.
WITH verdicts AS MATERIALIZED ${score_current_accounts},
links AS (SELECT DISTINCT post_id, account_id, retweeted_status_id FROM posts),
credits AS (
    SELECT source.account_id, repost.account_id AS reposter, coalesce(verdict, 'unknown') AS kind
    FROM links repost
    JOIN links source ON source.post_id = repost.retweeted_status_id
    LEFT JOIN verdicts ON verdicts.account_id = repost.account_id
    WHERE source.account_id <> repost.account_id
)
SELECT account_id, coalesce(any_value(verdict), 'unknown') AS verdict, count(*) AS n_reposts,
       count(*) FILTER (kind = 'bot') AS n_by_bots, count(*) FILTER (kind = 'human') AS n_by_humans,
       count(*) FILTER (kind = 'unknown') AS n_by_unknown, count(DISTINCT reposter) AS n_reposters,
       count(DISTINCT reposter) FILTER (kind = 'bot') AS n_bot_reposters,
       n_by_bots / nullif(n_by_bots + n_by_humans, 0) AS bot_share
FROM credits LEFT JOIN verdicts USING (account_id)
GROUP BY account_id
