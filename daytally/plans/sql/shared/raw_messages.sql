-- Every raw row with the fields of its payload. A field of another JSON type is null.
SELECT
    raw_event_id, received_at, run_id, chat_id,
    coalesce(json_type(doc, '$.message') = 'OBJECT', false) AS is_message,
    CASE WHEN json_type(doc, '$.update_id') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.update_id' AS BIGINT) END AS update_id,
    CASE WHEN json_type(doc, '$.message.date') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.message.date' AS BIGINT) END AS sent,
    CASE WHEN json_type(doc, '$.message.text') = 'VARCHAR'
        THEN doc ->> '$.message.text' END AS text
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM raw_events)
