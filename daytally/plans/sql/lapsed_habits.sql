WITH latest AS (
    SELECT habit_id, max(date) AS last_date
    FROM habits_logs
    WHERE date <= DATE '2026-06-15'
    GROUP BY habit_id
),
flagged AS (
    SELECT
        *,
        coalesce(last_date >= DATE '2026-06-09', false) AS is_recent,
        bool_or(is_recent) OVER (PARTITION BY chat_id) AS chat_still_logs
    FROM habits
    LEFT JOIN latest USING (habit_id)
)
SELECT
    habit_id, chat_id, name, last_date,
    (DATE '2026-06-15' - last_date)::INTEGER AS days_silent,
    chat_still_logs
FROM flagged
LEFT JOIN chats USING (chat_id)
WHERE is_active IS NOT FALSE AND NOT is_recent AND left_at IS NULL
