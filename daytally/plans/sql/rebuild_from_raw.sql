WITH messages AS {{raw_messages}}
SELECT habit_id, date, chat_id, value::DECIMAL(5, 2) AS value, update_id, raw_event_id
FROM {{entries}}
QUALIFY row_number() OVER (PARTITION BY habit_id, date ORDER BY update_id DESC, raw_event_id) = 1
