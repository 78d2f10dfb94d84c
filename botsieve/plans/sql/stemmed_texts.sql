-- For each row of "texts", by its text_key, the stems of its words, each followed by a blank.
WITH words AS MATERIALIZED (
    SELECT text_key, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT text_key, regexp_extract_all(lower(text), '[\pL\pN]+') AS found FROM texts)
)
SELECT text_key, coalesce(string_agg(stem || ' ', '' ORDER BY place), '') AS stemmed
FROM texts LEFT JOIN words USING (text_key) LEFT JOIN ${porter_stems} USING (word)
GROUP BY text_key
