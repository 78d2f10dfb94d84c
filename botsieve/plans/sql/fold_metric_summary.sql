-- The ROC area of each fold, and the mean and spread of each model's folds.
WITH ranked AS (
    SELECT model_name, fold, is_human,
           rank() OVER (PARTITION BY model_name, fold ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, fold, score) - 1) / 2 AS mean_rank
    FROM ${usable_scores}
), folds AS (
    SELECT model_name, fold, count(*) AS n_rows, count(*) FILTER (is_human) AS n_human,
           (sum(mean_rank) FILTER (is_human) - n_human * (n_human + 1) / 2)
               / nullif(n_human * (n_rows - n_human), 0) AS fold_roc_area
    FROM ranked
    GROUP BY model_name, fold
), models AS (
    SELECT model_name, avg(fold_roc_area) AS mean_roc_area,
           stddev_pop(fold_roc_area) AS sd_roc_area
    FROM folds
    GROUP BY model_name
)
SELECT model_name, fold, n_rows, fold_roc_area, mean_roc_area, sd_roc_area,
       mean_roc_area IS NOT NULL
           AND rank() OVER (ORDER BY round(mean_roc_area, 12) DESC NULLS LAST, model_name) = 1
           AS is_best
FROM folds JOIN models USING (model_name)
