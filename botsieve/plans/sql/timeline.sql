-- Each account's newest posts.
SELECT *, row_number() OVER (
    PARTITION BY account_id ORDER BY created_at DESC, post_id DESC)::INTEGER AS recency
FROM ${post_marks}
QUALIFY recency <= $depth
