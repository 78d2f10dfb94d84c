-- Each matched request joined to all that its account had done by then.
WITH asked AS (
    SELECT request_id, account_id, requested_at
    FROM ${resolve_check_requests} JOIN (SELECT DISTINCT * FROM check_requests) USING (request_id)
    WHERE account_id IS NOT NULL
), profile AS (
    SELECT request_id, fetched_at, followers_count, created_at
    FROM asked JOIN account_profiles USING (account_id)
    WHERE lookup_error IS NULL AND fetched_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), seen AS (
    SELECT * FROM asked JOIN ${post_marks} USING (account_id)
    WHERE created_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY created_at DESC, post_id DESC) <= 200
), rates AS (
    SELECT request_id, count(*) AS n_posts, avg(is_repost::INTEGER) AS retweets,
           avg((has_url AND (is_repost OR is_english))::INTEGER) AS with_url,
           avg((has_mention AND (is_repost OR is_english))::INTEGER) AS with_mention
    FROM seen GROUP BY request_id
)
SELECT request_id, account_id, fetched_at, followers_count AS follower_count,
       (requested_at::DATE - created_at::DATE)::INTEGER AS age_days,
       coalesce(n_posts, 0) AS n_posts, coalesce(retweets, 0) AS retweets,
       coalesce(with_url, 0) AS with_url, coalesce(with_mention, 0) AS with_mention
FROM asked LEFT JOIN profile USING (request_id) LEFT JOIN rates USING (request_id)
