-- The first delivery, from the saved offset on, of each message that the raw log lacks.
SELECT *
FROM {{polled_updates}} AS polled
WHERE kind = 'message' AND update_id >= 3390000000
    AND chat_id IS NOT NULL AND message_id IS NOT NULL
    AND NOT EXISTS (
        FROM raw_events AS raw
        WHERE raw.chat_id = polled.chat_id AND raw.message_id = polled.message_id::VARCHAR
    )
QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY update_id, response_id) = 1
