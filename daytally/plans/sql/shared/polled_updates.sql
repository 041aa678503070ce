-- Every element of a usable response, with the fields of its message or edit.
WITH elements AS (
    SELECT response_id, run_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(doc, '$.result[*]') AS items FROM {{checked_responses}})
    WHERE is_ok
),
kinds AS (
    SELECT *, CASE
        WHEN json_type(item, '$.message') = 'OBJECT' THEN 'message'
        WHEN json_type(item, '$.edited_message') = 'OBJECT' THEN 'edited_message'
        ELSE 'other' END AS kind
    FROM elements
)
SELECT
    response_id, position::INTEGER AS position, run_id, kind,
    CASE WHEN json_type(item, '$.update_id') LIKE '%BIGINT'
        THEN try_cast(item ->> '$.update_id' AS BIGINT) END AS update_id,
    CASE WHEN json_type(body, '$.chat.id') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.chat.id' AS BIGINT) END AS chat_id,
    CASE WHEN json_type(body, '$.message_id') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.message_id' AS BIGINT) END AS message_id,
    CASE WHEN json_type(body, '$.date') LIKE '%BIGINT'
        THEN try_cast(body ->> '$.date' AS BIGINT) END AS sent,
    CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN body ->> '$.text' END AS text
FROM (SELECT *, CASE WHEN kind <> 'other' THEN json_extract(item, kind) END AS body FROM kinds)
