SELECT
    name,
    isodow(date)::INTEGER AS weekday,
    count(*) AS facts,
    count(DISTINCT chat_id) AS chats,
    avg((value > 0)::INTEGER) AS done_share,
    avg(value)::DOUBLE AS mean_value
FROM habits_logs
JOIN habits USING (habit_id)
WHERE value IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
