-- Each prepared account with the index of its label and flags, and their numbers of known values.
WITH known AS (
    SELECT list(column_name || '=' || category) AS names, list(index_no) AS indexes,
           list(column_name) AS owners
    FROM ${category_index}
)
SELECT id, split, indexes[list_position(names, 'account_type=' || account_type)] AS label,
       [follower_count, friends_count, listed_count, statuses_count,
        retweets, with_url, with_mention, age_days, avg_cosine]::DOUBLE[] AS numbers,
       ['geo_enabled', 'verified', 'has_extended_profile', 'default_profile',
        'default_profile_image'] AS flags,
       [geo_enabled, verified, has_extended_profile, default_profile,
        default_profile_image] AS categories,
       [coalesce(len([o FOR o IN owners IF o = flag]), 0) FOR flag IN flags] AS sizes,
       [indexes[list_position(names, flags[i] || '=' || categories[i])] FOR i IN range(1, 6)]
           AS places
FROM ${prepare_training_table}, known
