-- What `stream_raw_ingest` returns, without the payload and the name of the batch.
SELECT chat_id, message_id, update_id, 'telegram' AS data_source
FROM (SELECT chat_id, message_id::VARCHAR AS message_id, update_id FROM {{original_messages}})
ANTI JOIN raw_events USING (chat_id, message_id)
