WITH days AS (
    SELECT habit_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM habits_logs
    GROUP BY habit_id
)
SELECT
    days.habit_id,
    day AS date,
    CASE WHEN logs.date = day THEN logs.value END AS value,
    CASE
        WHEN logs.date < day THEN 'not_logged'
        WHEN logs.value IS NULL THEN 'blank'
        WHEN logs.value > 0 THEN 'done'
        ELSE 'not_done' END AS status,
    (day - logs.date)::INTEGER AS days_since_log
FROM days
ASOF JOIN habits_logs AS logs ON logs.habit_id = days.habit_id AND logs.date <= day
