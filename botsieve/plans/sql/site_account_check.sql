-- Every request with the forest's answer for its account.
SELECT request_id, account_id, p_human, coalesce(verdict, 'unknown') AS verdict
FROM ${resolve_check_requests} LEFT JOIN ${score_current_accounts} USING (account_id)
