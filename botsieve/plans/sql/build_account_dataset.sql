-- One training row for each list entry with a current profile.
SELECT entry_no, account_id AS id, account_type, screen_name,
       follower_count, friends_count, listed_count, statuses_count,
       geo_enabled, verified, created_at, has_extended_profile,
       default_profile, default_profile_image,
       retweets, with_url, with_mention, avg_cosine, description, tweet_text
FROM account_labels JOIN ${account_features} USING (account_id)
