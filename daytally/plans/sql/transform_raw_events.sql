WITH messages AS {{raw_messages}}
SELECT raw_event_id, run_id, update_id, habit_id, date, value
FROM {{entries}}
