-- Indexed vectors rescaled to the range of their train rows.
WITH cells AS MATERIALIZED (
    SELECT id, split, unnest(features) AS number, generate_subscripts(features, 1) AS place
    FROM ${indexed_feature_vectors}
), varying_places AS (
    SELECT place, min(number) AS low, max(number) AS high
    FROM cells WHERE split = 'train'
    GROUP BY place HAVING low < high
)
SELECT id, split, list(coalesce((number - low) / (high - low), 0.5) ORDER BY place) AS features
FROM cells LEFT JOIN varying_places USING (place)
GROUP BY id, split
