-- Recall and precision at every threshold, and the point at recall 0.
WITH points AS MATERIALIZED ${threshold_metrics}
SELECT model_name, threshold_no AS point_no, threshold, recall, "precision" FROM points
UNION ALL
SELECT model_name, 0, NULL, 0, "precision" FROM points WHERE threshold_no = 1
