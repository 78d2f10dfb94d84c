-- Both rates at every threshold, and the two end points.
WITH points AS MATERIALIZED ${threshold_metrics}
SELECT model_name, threshold_no AS point_no, threshold,
       coalesce(false_pos / nullif(max(false_pos) OVER (PARTITION BY model_name), 0), 0) AS fpr,
       recall AS tpr
FROM points
UNION ALL
SELECT model_name, 0, NULL, 0, 0 FROM points GROUP BY model_name
UNION ALL
SELECT model_name, count(*) + 1, NULL, 1, 1 FROM points GROUP BY model_name
