WITH messages AS {{raw_messages}}
SELECT
    raw_event_id, chat_id, update_id,
    to_timestamp(sent) AT TIME ZONE 'UTC' AS sent_at,
    date AS local_date,
    strftime(date, '%Y%m') AS month_date,
    text
FROM {{readings}}
WHERE is_message
