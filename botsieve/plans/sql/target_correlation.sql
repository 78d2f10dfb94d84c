-- The label's column of the correlation matrix, ranked.
SELECT feature_a AS feature, n_rows, correlation,
       row_number() OVER (
           ORDER BY round(correlation, 12) DESC NULLS LAST, feature_a)::INTEGER AS rank_no
FROM ${correlation_matrix}
WHERE feature_b = 'account_type' AND feature_a <> 'account_type'
