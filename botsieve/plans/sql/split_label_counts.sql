-- The labels in the train rows, the test rows and each fold.
SELECT subset,
       count(*) FILTER (account_type = 'bot') AS n_bot,
       count(*) FILTER (account_type = 'human') AS n_human,
       n_human / nullif(n_bot + n_human, 0) AS human_share
FROM (SELECT unnest(['train', 'test', 'fold_0', 'fold_1', 'fold_2', 'fold_3', 'fold_4']) AS subset)
LEFT JOIN ${prepare_training_table} ON subset IN (split, 'fold_' || fold)
GROUP BY subset
