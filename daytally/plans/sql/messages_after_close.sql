WITH messages AS {{raw_messages}}
SELECT
    habit_id,
    strftime(date, '%Y%m') AS month_date,
    chat_id,
    count(*) AS late_entries,
    count(DISTINCT date) AS late_days,
    max(received_at) AS last_received_at
FROM {{entries}}
WHERE received_at > date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 5 HOUR
GROUP BY ALL
