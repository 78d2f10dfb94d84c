-- The first ten of all pairs that share a stem.
SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id
           ORDER BY n_shared * n_shared / (size_a * size_b) DESC, post_a, post_b
       )::INTEGER AS rank_no,
       post_a, post_b, n_shared::INTEGER AS n_shared,
       (size_a + size_b - n_shared)::INTEGER AS n_union, cosine
FROM ${timeline_post_pairs}
WHERE post_a < post_b AND n_shared > 0
QUALIFY rank_no <= 10
