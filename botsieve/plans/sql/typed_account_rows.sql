-- Every line's numbers, age and categories; what is not written in the right form is null.
WITH counts AS (
    SELECT line_no, try_cast(regexp_extract(COLUMNS('_count$'), '^ *([+-]?\d+) *$', 1) AS INTEGER)
    FROM account_rows
), decimals AS (
    SELECT line_no, try_cast(regexp_extract(
        COLUMNS(['retweets', 'with_url', 'with_mention', 'avg_cosine']),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM account_rows
), rates AS (
    SELECT line_no, nullif(nullif(COLUMNS(* EXCLUDE (line_no)), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM decimals
), rest AS (
    SELECT line_no, id,
           nullif(COLUMNS('account_type|geo_enabled|verified|_profile'), ''),
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS opened,
           if(strftime(opened, '%Y-%m-%d %H:%M:%S') = created_at AND year(opened) > 0,
              DATE '2024-01-01' - opened::DATE, NULL)::INTEGER AS age_days
    FROM account_rows
)
SELECT line_no, id, account_type, follower_count, friends_count, listed_count, statuses_count,
       retweets, with_url, with_mention, age_days, avg_cosine,
       geo_enabled, verified, has_extended_profile, default_profile, default_profile_image
FROM rest JOIN counts USING (line_no) JOIN rates USING (line_no)
