-- Each delivered line, decoded byte by byte and cut into comma-terminated fields.
WITH decoded AS (
    SELECT line_no, file_name, regexp_replace(coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(raw_line), '..'),
        lambda byte: chr(('0x' || byte)::INTEGER)), ''), ''), '\r$', '') AS record
    FROM label_lines
), cut AS (
    SELECT *, regexp_extract_all(record || ',', '("([^"]|"")*"|[^",]*),', 1) AS written,
           coalesce(array_to_string(written, ',') = record, false) AS is_sound
    FROM decoded
), unquoted AS (
    SELECT *, list_transform(if(is_sound, written, []), lambda field: nullif(trim(
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ' '), '')) AS fields
    FROM cut
)
SELECT line_no, file_name, fields[1] AS id_text,
       if(regexp_full_match(id_text, '[0-9]+'), nullif(try_cast(id_text AS BIGINT), 0), NULL)
           AS account_id,
       fields[2] AS account_type,
       CASE WHEN trim(record, ' ') = '' THEN 'empty'
            WHEN NOT is_sound THEN 'bad_quotes'
            WHEN account_id IS NULL THEN 'bad_id'
            WHEN account_type IN ('bot', 'human') THEN 'ok'
            ELSE 'bad_label' END AS status
FROM unquoted
