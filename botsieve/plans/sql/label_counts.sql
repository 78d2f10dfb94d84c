-- Lines and first lines per label as written.
WITH marked AS (
    SELECT coalesce(account_type, '') AS account_type,
           line_no = min(line_no) OVER (PARTITION BY id) AS is_first
    FROM account_rows
)
SELECT account_type, count(*) AS n_lines, count(*) FILTER (is_first) AS n_accounts,
       n_accounts / (SELECT count(DISTINCT id) FROM account_rows) AS account_share
FROM marked
GROUP BY account_type
