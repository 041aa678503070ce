WITH messages AS {{raw_messages}}
SELECT
    chat_id, keyword,
    count(*) AS messages,
    min(date) AS first_date,
    max(date) AS last_date,
    chat_id IN (SELECT chat_id FROM habits) AS has_any_habit
FROM {{readings}} AS readings
ANTI JOIN habits ON habits.chat_id = readings.chat_id AND habits.name = readings.keyword
WHERE date IS NOT NULL AND keyword IS NOT NULL
GROUP BY chat_id, keyword
