-- Pearson's coefficient of all pairs of variables over the accounts that have both.
WITH numbers AS (
    SELECT id, COLUMNS('_count$|^(retweets|with_url|with_mention|age_days|avg_cosine)$')
    FROM ${labelled_first_lines}
), accounts AS (
    FROM ${category_codes} JOIN numbers USING (id)
), cells AS MATERIALIZED (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM accounts)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(a.number + b.number) AS n_rows,
       nullif(corr(a.number, b.number), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (id)
GROUP BY a.feature, b.feature
