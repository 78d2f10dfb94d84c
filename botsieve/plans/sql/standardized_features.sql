-- One-hot vectors centred and scaled by their train rows.
WITH cells AS MATERIALIZED (
    SELECT id, split, unnest(features) AS number, generate_subscripts(features, 1) AS place
    FROM ${one_hot_feature_vectors}
), varying_places AS (
    SELECT place, avg(number) AS mean, stddev_samp(number) AS deviation
    FROM cells WHERE split = 'train'
    GROUP BY place HAVING min(number) < max(number)
)
SELECT id, split, list(coalesce((number - mean) / deviation, 0) ORDER BY place) AS features
FROM cells LEFT JOIN varying_places USING (place)
GROUP BY id, split
