WITH messages AS {{raw_messages}},
touched AS (
    FROM {{entries}} WHERE run_id IN (SELECT run_id FROM job_runs WHERE state = 'failed')
)
SELECT
    habit_id, date,
    stored.value AS old_value,
    latest.value::DECIMAL(5, 2) AS new_value,
    CASE
        WHEN stored.habit_id IS NULL THEN 'inserted'
        WHEN stored.value = latest.value THEN 'unchanged'
        ELSE 'updated' END AS action
FROM {{last_entries}} AS latest
SEMI JOIN touched USING (habit_id, date)
LEFT JOIN habits_logs AS stored USING (habit_id, date)
