-- The sorted distinct stems of each English original, stop words left out.
WITH words AS (
    SELECT post_id, stem, word IN (SELECT word FROM stop_words WHERE lang = 'en') AS is_stop
    FROM ${post_words} JOIN ${lancaster_stem_vocabulary} USING (word)
)
SELECT post_id, account_id, count(stem)::INTEGER AS n_words,
       (count(*) FILTER (is_stop))::INTEGER AS n_stop_words,
       coalesce(list_sort(list(DISTINCT stem) FILTER (NOT is_stop)), []) AS stems
FROM ${english_original_posts} LEFT JOIN words USING (post_id)
GROUP BY post_id, account_id
