-- Cumulative counts from each model's highest score down.
WITH counts AS (
    SELECT DISTINCT model_name, dense_rank() OVER downwards AS threshold_no, score AS threshold,
           count(*) FILTER (is_human) OVER downwards AS true_pos,
           count(*) FILTER (NOT is_human) OVER downwards AS false_pos,
           count(*) FILTER (is_human) OVER (PARTITION BY model_name) AS n_human
    FROM ${usable_scores}
    WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT * EXCLUDE (n_human), true_pos / (true_pos + false_pos) AS "precision",
       if(n_human = 0, 0, true_pos / n_human) AS recall,
       if(true_pos = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f_measure
FROM counts
