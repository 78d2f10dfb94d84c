-- CSV keeps every value, but cannot tell the empty string from null.
SELECT line_no, id, nullif(COLUMNS(* EXCLUDE (line_no, id)), '') FROM account_rows
