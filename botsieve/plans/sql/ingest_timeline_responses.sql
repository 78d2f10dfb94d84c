-- The usable elements of all answers that are JSON arrays.
WITH arrays AS (
    SELECT response_id, account_id,
           json_extract(try_cast(response_body AS JSON), '$[*]') AS items
    FROM timeline_responses
), elements AS (
    SELECT response_id, account_id, unnest(items) AS item,
           generate_subscripts(items, 1)::INTEGER AS item_no
    FROM arrays
), typed AS (
    SELECT response_id, item_no,
           if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> '$.id' AS BIGINT), NULL)
               AS post_id,
           account_id,
           make_timestamp(epoch_us(
               try_strptime(item ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y'))) AS created_at,
           if(json_type(item, '$.full_text') = 'VARCHAR', item ->> '$.full_text', NULL)
               AS full_text,
           if(json_type(item, '$.lang') = 'VARCHAR', item ->> '$.lang', NULL) AS lang,
           if(json_type(item, '$.retweeted_status.id') LIKE '%BIGINT',
              try_cast(item ->> '$.retweeted_status.id' AS BIGINT), NULL) AS retweeted_status_id,
           [json_extract_string(url, '$')
            FOR url IN json_extract(item, '$.entities.urls[*].url')
            IF json_type(url) = 'VARCHAR'] AS urls,
           [json_extract_string(handle, '$')
            FOR handle IN json_extract(item, '$.entities.user_mentions[*].screen_name')
            IF json_type(handle) = 'VARCHAR'] AS user_mentions
    FROM elements
    WHERE regexp_full_match(item ->> '$.created_at', '\w{3} \w{3} \d\d [\d:]{8} [+-]\d{4} \d{4}')
)
SELECT * FROM typed WHERE post_id IS NOT NULL AND created_at IS NOT NULL
