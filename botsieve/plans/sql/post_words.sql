-- One row for each use of a word in a cleaned post.
SELECT *
FROM (SELECT post_id, unnest(string_split(squeezed, ' ')) AS word FROM ${clean_post_text})
WHERE word <> ''
