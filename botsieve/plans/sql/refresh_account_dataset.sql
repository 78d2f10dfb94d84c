-- The rows built from all data, set against those built from the data before the cut-off.
WITH early_posts AS (FROM posts WHERE received_at < TIMESTAMP '2023-12-01'),
early_lookups AS (FROM account_profiles WHERE fetched_at < TIMESTAMP '2023-12-01'),
stored AS MATERIALIZED (
    WITH posts AS (FROM early_posts), account_profiles AS (FROM early_lookups)
    FROM ${build_account_dataset}
),
merged AS MATERIALIZED ${build_account_dataset},
touched AS (
    SELECT account_id FROM posts WHERE received_at >= TIMESTAMP '2023-12-01'
    UNION
    SELECT account_id FROM account_profiles WHERE fetched_at >= TIMESTAMP '2023-12-01'
)
SELECT entry_no,
       CASE WHEN entry_no NOT IN (SELECT entry_no FROM stored) THEN 'insert'
            WHEN id IN (FROM touched) THEN 'update'
            ELSE 'keep' END AS change_kind,
       * EXCLUDE (entry_no)
FROM merged
UNION ALL
SELECT entry_no, 'delete', * EXCLUDE (entry_no)
FROM stored
WHERE entry_no NOT IN (SELECT entry_no FROM merged)
