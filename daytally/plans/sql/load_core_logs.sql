WITH winners AS (
    SELECT date, habit_id, value::DECIMAL(5, 2) AS value
    FROM staged_logs
    SEMI JOIN habits USING (habit_id)
    WHERE date IS NOT NULL AND coalesce(staged_logs.value, 0) BETWEEN -999 AND 999
    QUALIFY row_number() OVER (PARTITION BY date, habit_id ORDER BY record_id DESC) = 1
)
FROM winners
UNION ALL BY NAME
FROM habits_logs ANTI JOIN winners USING (date, habit_id)
