-- Everything that is known of each current account, from its profile and its timeline.
SELECT account_id, screen_name, followers_count AS follower_count,
       friends_count, listed_count, statuses_count,
       CASE COLUMNS(['geo_enabled', 'verified', 'has_extended_profile', 'default_profile',
                     'default_profile_image'])
           WHEN true THEN 'True' WHEN false THEN 'False' END,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       (DATE '2024-01-01' - created_at::DATE)::INTEGER AS age_days,
       coalesce(retweets, 0) AS retweets, coalesce(with_url, 0) AS with_url,
       coalesce(with_mention, 0) AS with_mention, coalesce(avg_cosine, 0) AS avg_cosine,
       description, coalesce(tweet_text, '') AS tweet_text
FROM (SELECT * EXCLUDE (description) FROM ${current_profiles})
JOIN ${clean_descriptions} USING (account_id)
LEFT JOIN ${timeline_rates} USING (account_id)
LEFT JOIN ${avg_post_similarity} USING (account_id)
LEFT JOIN ${account_post_text} USING (account_id)
