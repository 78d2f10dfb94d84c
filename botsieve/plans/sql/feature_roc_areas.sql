-- Each number's area from the rank sum of the humans, with mean ranks for ties.
WITH cells AS (
    UNPIVOT (
        SELECT account_type,
               COLUMNS('_count$|^(retweets|with_url|with_mention|age_days|avg_cosine)$')::DOUBLE
        FROM ${prepare_training_table}
    ) ON COLUMNS(* EXCLUDE (account_type)) INTO NAME feature VALUE number
), ranked AS (
    SELECT feature, account_type = 'human' AS is_human,
           rank() OVER (PARTITION BY feature ORDER BY number)
               + (count(*) OVER (PARTITION BY feature, number) - 1) / 2 AS mean_rank
    FROM cells
)
SELECT feature, count(*) FILTER (is_human) AS n_human, count(*) FILTER (NOT is_human) AS n_bot,
       (sum(mean_rank) FILTER (is_human) - n_human * (n_human + 1) / 2)
           / nullif(n_human * n_bot, 0) AS roc_area
FROM ranked
GROUP BY feature
