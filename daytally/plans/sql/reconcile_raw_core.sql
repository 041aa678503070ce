WITH messages AS {{raw_messages}}
SELECT
    habit_id, date,
    latest.value::DECIMAL(5, 2) AS raw_value,
    stored.value AS stored_value,
    CASE
        WHEN stored.habit_id IS NULL THEN 'only_raw'
        WHEN latest.habit_id IS NULL THEN 'only_stored'
        WHEN stored.value IS DISTINCT FROM latest.value THEN 'different' END AS status
FROM habits_logs AS stored
FULL JOIN {{last_entries}} AS latest USING (habit_id, date)
WHERE status IS NOT NULL
