-- Every list entry with the outcome of its account's latest lookup.
WITH latest AS (
    SELECT * FROM account_profiles
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) = 1
)
SELECT e.entry_no, e.account_id, e.account_type,
       CASE WHEN e.account_id IS NULL THEN 'no_id'
            WHEN l.account_id IS NULL THEN 'never_fetched'
            WHEN l.lookup_error IS NOT NULL THEN 'failed'
            ELSE 'found' END AS status,
       l.lookup_error,
       CASE WHEN l.lookup_error IS NULL THEN l.screen_name END AS screen_name
FROM account_labels e LEFT JOIN latest l ON e.account_id = l.account_id
