-- Each account's first line and its number of lines.
SELECT *, count(*) OVER (PARTITION BY id) AS n_lines
FROM account_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
