-- Every post in lower-case ASCII without punctuation and link starts.
WITH lowered AS (
    SELECT DISTINCT post_id, lower(replace(
        regexp_replace(coalesce(full_text, ''), '[^\x00-\x7F]', '', 'g'), chr(10), ' ')) AS text
    FROM posts
), stripped AS (
    SELECT post_id, regexp_replace(text, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g') AS text
    FROM lowered
), plain AS (
    SELECT post_id, regexp_replace(text, '[^a-z0-9_\x09-\x0D ]', ' ', 'g') AS text FROM stripped
)
SELECT post_id,
       regexp_replace(regexp_replace(
           text, 'http[^\x09-\x0D ]+', ' ', 'g'), 'www[^\x09-\x0D ]+', ' ', 'g') AS cleaned,
       trim(regexp_replace(cleaned, '[\x09-\x0D ]+', ' ', 'g'), ' ') AS squeezed
FROM plain
