-- The train values of the label and the flags, commonest first.
SELECT column_name, category, count(*) AS n_rows,
       (row_number() OVER (
           PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS index_no
FROM (
    UNPIVOT (FROM ${prepare_training_table} WHERE split = 'train')
    ON COLUMNS('account_type|geo_enabled|verified|_profile') INTO NAME column_name VALUE category
)
GROUP BY column_name, category
