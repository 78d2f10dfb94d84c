-- The trapezoids under each model's precision-recall curve.
WITH strips AS (
    SELECT model_name,
           (recall - lag(recall) OVER along) * ("precision" + lag("precision") OVER along) / 2
               AS area
    FROM ${pr_curve}
    WINDOW along AS (PARTITION BY model_name ORDER BY point_no)
)
SELECT model_name, n_human, n_bot, if(n_human > 0, sum(area), NULL) AS pr_area
FROM ${roc_area} JOIN strips USING (model_name)
GROUP BY model_name, n_human, n_bot
