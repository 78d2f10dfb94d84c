-- The complete labelled accounts with their split and fold.
SELECT * EXCLUDE (bucket)
       REPLACE (coalesce(description, '') AS description, coalesce(tweet_text, '') AS tweet_text),
       if(bucket < 80, 'train', 'test') AS split,
       if(bucket < 80, bucket % 5, NULL)::INTEGER AS fold
FROM (SELECT *, ('0x' || md5(id::VARCHAR)[:8])::BIGINT % 100 AS bucket FROM ${labelled_first_lines})
WHERE COLUMNS('_count$|^(retweets|with_url|with_mention|age_days|avg_cosine)$') IS NOT NULL
