-- All ordered pairs of English originals in a timeline whose cleaned texts differ.
WITH kept AS MATERIALIZED (
    SELECT account_id, post_id, cleaned, stems
    FROM ${timeline}
    JOIN ${post_stem_sets} USING (post_id, account_id)
    JOIN ${clean_post_text} USING (post_id)
)
SELECT a.account_id, a.post_id AS post_a, b.post_id AS post_b,
       len(a.stems) AS size_a, len(b.stems) AS size_b,
       len(list_intersect(a.stems, b.stems)) AS n_shared,
       CASE WHEN n_shared = 0 THEN 0 ELSE n_shared / sqrt(size_a * size_b) END AS cosine
FROM kept a JOIN kept b ON a.account_id = b.account_id AND a.cleaned <> b.cleaned
