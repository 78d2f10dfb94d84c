-- Each model's area from the rank sum of its humans, with mean ranks for ties.
WITH ranked AS (
    SELECT model_name, is_human,
           rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM ${usable_scores}
)
SELECT model_name, count(*) FILTER (is_human) AS n_human, count(*) FILTER (NOT is_human) AS n_bot,
       (sum(mean_rank) FILTER (is_human) - n_human * (n_human + 1) / 2)
           / nullif(n_human * n_bot, 0) AS roc_area
FROM ranked
GROUP BY model_name
