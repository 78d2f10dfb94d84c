-- Archived posts beside their latest polled versions.
WITH archived AS (SELECT DISTINCT * FROM posts),
polled AS (
    SELECT * FROM ${ingest_timeline_responses}
    JOIN (SELECT response_id, fetched_at FROM timeline_responses) USING (response_id)
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
)
SELECT post_id, a.account_id, a.created_at, coalesce(p.full_text, a.full_text) AS full_text,
       a.lang, a.retweeted_status_id,
       if(coalesce(p.full_text, a.full_text) IS DISTINCT FROM a.full_text, 'update', 'keep')
           AS change_kind
FROM archived a LEFT JOIN polled p USING (post_id)
UNION ALL
SELECT post_id, account_id, created_at, full_text, lang, retweeted_status_id, 'insert'
FROM polled ANTI JOIN archived USING (post_id)
