-- Shares over all of an account's posts.
SELECT account_id, count(*) AS n_posts, count(*) FILTER (is_english) AS n_english,
       avg(is_repost::INTEGER) AS retweets,
       avg(has_url::INTEGER) AS with_url,
       avg(has_mention::INTEGER) AS with_mention
FROM ${post_marks}
GROUP BY account_id
