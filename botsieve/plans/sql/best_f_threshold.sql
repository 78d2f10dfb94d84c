-- Each model's point with the highest F-measure.
SELECT model_name, threshold, "precision", recall, f_measure
FROM ${threshold_metrics} JOIN ${roc_area} USING (model_name)
QUALIFY row_number() OVER (
    PARTITION BY model_name
    ORDER BY true_pos / (true_pos + false_pos + n_human) DESC, threshold DESC) = 1
