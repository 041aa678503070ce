WITH messages AS {{raw_messages}},
runs AS (
    SELECT run_id FROM raw_events UNION SELECT run_id FROM job_runs WHERE job_name = 'daily'
)
SELECT
    runs.run_id, state,
    count(raw.raw_event_id) AS raw_rows,
    count(DISTINCT raw.chat_id) AS chats,
    count(habit_id) AS entries,
    count(raw.raw_event_id) - count(habit_id) AS rejected,
    count(DISTINCT (habit_id, date)) FILTER (habit_id IS NOT NULL) AS facts_touched
FROM runs
LEFT JOIN job_runs USING (run_id)
LEFT JOIN raw_events AS raw USING (run_id)
LEFT JOIN {{entries}} USING (raw_event_id)
GROUP BY runs.run_id, state
