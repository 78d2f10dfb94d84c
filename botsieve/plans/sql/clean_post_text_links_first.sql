-- Every post's words after links and mentions were cut out whole.
WITH between_links AS (
    SELECT DISTINCT post_id, regexp_split_to_array(
        lower(regexp_replace(coalesce(full_text, ''), '[^\x00-\x7F]', '', 'g')),
        '(@|htt://|http://|https://|www)[^\x09-\x0D ]+') AS pieces
    FROM posts
)
SELECT post_id,
       trim(regexp_replace(array_to_string(pieces, ' '), '[^a-z0-9_]+', ' ', 'g')) AS squeezed,
       (len(pieces) - 1)::INTEGER AS n_removed
FROM between_links
