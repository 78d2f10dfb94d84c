-- Each account's latest lookup, if it succeeded.
SELECT * EXCLUDE (lookup_error)
FROM (
    SELECT * FROM account_profiles
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) = 1
)
WHERE lookup_error IS NULL
