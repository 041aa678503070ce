-- What `extract_raw_events` returns, without the payload, the fresh ids and the load time.
SELECT
    chat_id,
    message_id::VARCHAR AS message_id,
    update_id,
    'telegram' AS data_source,
    run_id,
    (SELECT max(update_id) + 1 FROM {{polled_updates}}) AS next_offset
FROM {{new_polled_messages}}
