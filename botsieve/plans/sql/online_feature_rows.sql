-- The model inputs of each current account from its 200 newest posts.
SELECT account_id, follower_count, friends_count, listed_count, statuses_count,
       retweets, with_url, with_mention, age_days, avg_cosine,
       geo_enabled, verified, has_extended_profile, default_profile, default_profile_image,
       description, tweet_text
FROM ${account_features:200}
