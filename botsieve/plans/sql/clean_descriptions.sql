-- Current descriptions in ASCII, without links, mentions and loose spacing.
WITH plain AS (
    SELECT account_id, regexp_replace(coalesce(description, ''), '[^\x00-\x7F]', '', 'g') AS text
    FROM ${current_profiles}
), unlinked AS (
    SELECT account_id,
           regexp_replace(text, '(@|htt://|http://|https://|www)[^\x09-\x0D ]+', '', 'g') AS text
    FROM plain
)
SELECT account_id, trim(regexp_replace(text, '[\x09-\x0D ]+', ' ', 'g'), ' ') AS description
FROM unlinked
