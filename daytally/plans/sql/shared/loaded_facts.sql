-- The stored facts after loading `messages`.
SELECT date, habit_id, coalesce(latest.value, stored.value)::DECIMAL(5, 2) AS value
FROM habits_logs AS stored
FULL JOIN {{last_entries}} AS latest USING (date, habit_id)
