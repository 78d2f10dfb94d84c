-- The distinct logged predictions with a valid label and score.
SELECT DISTINCT account_id, model_name, fold, account_type = 'human' AS is_human, score
FROM model_scores
WHERE account_type IN ('bot', 'human') AND NOT isnan(score) AND score BETWEEN 0 AND 1
