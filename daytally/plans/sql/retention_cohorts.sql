WITH activity AS (
    SELECT DISTINCT
        chat_id,
        date_trunc('month', date) AS month,
        min(date_trunc('month', date)) OVER (PARTITION BY chat_id) AS cohort
    FROM habits_logs
    JOIN habits USING (habit_id)
),
grid AS (
    SELECT
        cohort,
        count(DISTINCT chat_id) AS cohort_chats,
        unnest(range(date_diff('month', cohort, (SELECT max(month) FROM activity)) + 1)) AS later
    FROM activity
    GROUP BY cohort
)
SELECT
    strftime(grid.cohort, '%Y%m') AS cohort_month,
    later::INTEGER AS months_later,
    cohort_chats,
    count(chat_id) AS active_chats,
    count(chat_id) / cohort_chats AS retention
FROM grid
LEFT JOIN activity
    ON activity.cohort = grid.cohort AND date_diff('month', activity.cohort, month) = later
GROUP BY grid.cohort, later, cohort_chats
