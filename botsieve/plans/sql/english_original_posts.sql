-- English posts that are no reposts.
SELECT DISTINCT post_id, account_id, created_at, full_text
FROM posts
WHERE retweeted_status_id IS NULL AND lang = 'en'
