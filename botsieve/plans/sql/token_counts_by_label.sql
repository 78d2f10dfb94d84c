-- Uses and users of each token among the prepared accounts.
WITH kept AS MATERIALIZED (
    SELECT id, account_type, description_tokens, post_tokens
    FROM ${account_text_tokens} JOIN ${prepare_training_table} USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
), uses AS (
    SELECT id, account_type, 'description' AS text_field, unnest(description_tokens) AS token
    FROM kept
    UNION ALL
    SELECT id, account_type, 'tweet_text', unnest(post_tokens) FROM kept
)
SELECT text_field, token,
       count(*) FILTER (account_type = 'bot') AS bot_uses,
       count(*) FILTER (account_type = 'human') AS human_uses,
       count(DISTINCT id) FILTER (account_type = 'bot') AS bot_accounts,
       count(DISTINCT id) FILTER (account_type = 'human') AS human_accounts
FROM uses
GROUP BY text_field, token
