SELECT response_id, position, run_id, update_id, kind, chat_id, message_id, text
FROM {{polled_updates}}
