-- The rows of `messages` that report a storable value for a habit of their chat.
SELECT readings.*, habits.habit_id
FROM {{readings}} AS readings
JOIN habits ON habits.chat_id = readings.chat_id AND habits.name = readings.keyword
WHERE date IS NOT NULL AND value IS NOT NULL
