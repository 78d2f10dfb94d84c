-- Every request with the current account that holds the typed name.
WITH asked AS (
    SELECT DISTINCT request_id, translate(
        regexp_replace(coalesce(typed_name, ''), '^[\x09-\x0D ]*@?|[\x09-\x0D ]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
    FROM check_requests
), named AS (
    SELECT account_id, screen_name, fetched_at, translate(
        screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
    FROM ${current_profiles}
    WHERE screen_name <> ''
)
SELECT request_id, name_key, account_id, screen_name
FROM asked LEFT JOIN named USING (name_key)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, account_id DESC) = 1
