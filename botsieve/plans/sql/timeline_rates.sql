-- Shares per timeline; links and mentions count in reposts and English originals.
SELECT account_id, count(*) AS n_posts,
       avg(is_repost::INTEGER) AS retweets,
       avg((has_url AND (is_repost OR is_english))::INTEGER) AS with_url,
       avg((has_mention AND (is_repost OR is_english))::INTEGER) AS with_mention
FROM ${timeline}
GROUP BY account_id
