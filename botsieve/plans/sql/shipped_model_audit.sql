-- Labelled accounts by true label and the forest's verdict.
WITH firsts AS (
    SELECT * FROM ${build_account_dataset}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_no) = 1
), accounts AS MATERIALIZED (
    SELECT id AS row_key, *, DATE '2024-01-01' - created_at::DATE AS age_days
    FROM firsts
    WHERE account_type IN ('bot', 'human')
), cells AS (
    SELECT account_type, unnest(['bot', 'human', 'unknown']) AS verdict
    FROM (SELECT unnest(['bot', 'human']) AS account_type)
), scored AS (
    SELECT id, account_type, verdict, p_human FROM accounts JOIN ${forest_verdicts} USING (row_key)
)
SELECT account_type, verdict, count(id) AS n_accounts,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY account_type), 0) AS label_share,
       avg(p_human) AS mean_p_human
FROM cells LEFT JOIN scored USING (account_type, verdict)
GROUP BY account_type, verdict
