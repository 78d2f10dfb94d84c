-- All logged models by ROC area.
SELECT model_name, coalesce(n_human + n_bot, 0) AS n_rows, n_logged - n_rows AS n_ignored,
       roc_area, pr_area,
       row_number() OVER (ORDER BY roc_area DESC NULLS LAST, model_name)::INTEGER AS rank_no,
       rank_no = 1 AND roc_area IS NOT NULL AS is_best
FROM (SELECT model_name, count(DISTINCT account_id) AS n_logged FROM model_scores GROUP BY ALL)
LEFT JOIN ${roc_area} USING (model_name)
LEFT JOIN (SELECT model_name, pr_area FROM ${pr_area}) USING (model_name)
