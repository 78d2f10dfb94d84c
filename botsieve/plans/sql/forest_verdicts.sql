-- For each row of "accounts", by its row_key, the mean vote of a walk down every tree.
WITH RECURSIVE complete AS (
    SELECT * FROM accounts
    WHERE COLUMNS('_count$|^(retweets|with_url|with_mention|age_days|avg_cosine)$') IS NOT NULL
), numbers AS (
    UNPIVOT (
        SELECT row_key,
               COLUMNS('_count$|^(retweets|with_url|with_mention|age_days|avg_cosine)$')::DOUBLE
        FROM complete
    ) ON COLUMNS(* EXCLUDE (row_key)) INTO NAME feature VALUE number
), flags AS (
    UNPIVOT (
        SELECT row_key, geo_enabled, verified, has_extended_profile,
               default_profile, default_profile_image
        FROM complete
    ) ON COLUMNS(* EXCLUDE (row_key)) INTO NAME feature VALUE flag
), walk AS (
    SELECT row_key, unnest((SELECT list(tree_no) FROM forest_nodes WHERE node_no = 1)) AS tree_no,
           1::BIGINT AS node_no
    FROM complete
    UNION ALL
    SELECT row_key, tree_no, node_no
    FROM (
        SELECT row_key, tree_no,
               2 * node_no + if(number <= threshold OR flag = category, 0, 1) AS node_no
        FROM walk JOIN forest_nodes USING (tree_no, node_no)
        LEFT JOIN numbers USING (row_key, feature)
        LEFT JOIN flags USING (row_key, feature)
    ) JOIN forest_nodes USING (tree_no, node_no)
), votes AS (
    SELECT row_key, arg_max(human_share, node_no) AS vote
    FROM walk JOIN forest_nodes USING (tree_no, node_no)
    GROUP BY row_key, tree_no
)
SELECT row_key, avg(vote) AS p_human,
       CASE WHEN p_human > 0.5 THEN 'human' WHEN p_human <= 0.5 THEN 'bot'
            ELSE 'unknown' END AS verdict
FROM accounts LEFT JOIN votes USING (row_key)
GROUP BY row_key
