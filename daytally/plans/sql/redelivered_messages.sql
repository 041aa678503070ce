SELECT
    chat_id, message_id,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS distinct_updates,
    count(DISTINCT text) AS distinct_texts,
    min(update_id) AS first_update_id,
    EXISTS (
        FROM raw_events AS raw
        WHERE raw.chat_id = polled.chat_id AND raw.message_id = polled.message_id::VARCHAR
    ) AS already_stored
FROM {{polled_updates}} AS polled
WHERE kind = 'message' AND chat_id IS NOT NULL AND message_id IS NOT NULL
GROUP BY chat_id, message_id
HAVING deliveries > 1 OR already_stored
