-- Every written value beside its typed one, counted by what is wrong with it.
WITH written AS (
    FROM (SELECT * EXCLUDE (id, screen_name, description, tweet_text) FROM account_rows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
), numbers AS (
    UNPIVOT (
        SELECT line_no, age_days::DOUBLE AS created_at,
               COLUMNS('_count$|^(retweets|with_url|with_mention|avg_cosine)$')::DOUBLE
        FROM ${typed_account_rows}
    ) ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE number
), judged AS (
    SELECT column_name, CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN column_name = 'account_type' THEN if(text IN ('bot', 'human'), 'valid', 'malformed')
        WHEN regexp_matches(column_name, 'geo_enabled|verified|_profile')
            THEN if(text IN ('True', 'False'), 'valid', 'malformed')
        WHEN number IS NULL THEN 'malformed'
        WHEN number < 0 THEN 'out_of_range'
        WHEN number > 1 AND column_name IN ('retweets', 'with_url', 'with_mention', 'avg_cosine')
            THEN 'out_of_range'
        ELSE 'valid' END AS finding
    FROM written LEFT JOIN numbers USING (line_no, column_name)
)
SELECT column_name,
       count(*) FILTER (finding = 'missing') AS n_missing,
       count(*) FILTER (finding = 'malformed') AS n_malformed,
       count(*) FILTER (finding = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (finding = 'valid') AS n_valid
FROM judged
GROUP BY column_name
