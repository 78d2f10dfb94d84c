-- The posts of each timeline and their places in it.
SELECT post_id, account_id, recency, created_at, is_repost FROM ${timeline}
