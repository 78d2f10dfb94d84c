-- Original posts by tag and guess.
WITH originals AS (
    SELECT account_id, coalesce(lang, 'und') AS tag, coalesce(guess, 'und') AS guess
    FROM (SELECT DISTINCT * FROM posts) JOIN ${language_by_stop_words} USING (post_id)
    WHERE retweeted_status_id IS NULL
)
SELECT tag, guess, count(*) AS n_posts, count(DISTINCT account_id) AS n_accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY tag) AS tag_share
FROM originals
GROUP BY tag, guess
