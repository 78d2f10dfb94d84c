-- Each distinct post with what it counts towards.
SELECT post_id, account_id, created_at,
       retweeted_status_id IS NOT NULL AS is_repost,
       retweeted_status_id IS NULL AND coalesce(lang = 'en', false) AS is_english,
       coalesce(len(entities.urls) > 0, false) AS has_url,
       coalesce(len(entities.user_mentions) > 0, false) AS has_mention
FROM (SELECT DISTINCT * FROM posts)
