-- Stored labels beside delivered ones.
WITH stored AS (
    SELECT account_id, arg_min(account_type, entry_no) AS previous_type
    FROM account_labels
    WHERE account_id IS NOT NULL AND account_type IN ('bot', 'human')
    GROUP BY account_id
), delivered AS (
    SELECT account_id, arg_max(account_type, line_no) AS new_type, count(*) AS n_lines
    FROM ${ingest_label_lists}
    WHERE status = 'ok'
    GROUP BY account_id
)
SELECT account_id, previous_type, coalesce(new_type, previous_type) AS account_type,
       coalesce(n_lines, 0) AS n_lines,
       CASE WHEN previous_type IS NULL THEN 'insert'
            WHEN new_type <> previous_type THEN 'update'
            ELSE 'keep' END AS change_kind
FROM stored FULL JOIN delivered USING (account_id)
