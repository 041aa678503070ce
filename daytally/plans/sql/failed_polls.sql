SELECT
    response_id, run_id, polled_at,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[[:space:]]*') THEN 'no_body'
        WHEN doc IS NULL THEN 'bad_json'
        ELSE 'not_ok' END AS reason,
    CASE WHEN json_type(doc, '$.error_code') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.error_code' AS BIGINT) END AS error_code
FROM {{checked_responses}}
WHERE NOT is_ok
