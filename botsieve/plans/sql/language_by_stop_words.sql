-- For each post, the language with the most stop word hits.
WITH best AS (
    SELECT post_id, lang AS guess, count(*) AS hits
    FROM ${post_words} JOIN (SELECT DISTINCT * FROM stop_words) USING (word)
    GROUP BY post_id, lang
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, lang) = 1
)
SELECT post_id, guess, coalesce(hits, 0)::INTEGER AS hits
FROM (SELECT DISTINCT post_id FROM posts) LEFT JOIN best USING (post_id)
