WITH messages AS {{typed_messages}},
steps AS (
    SELECT
        habit_id, habits.chat_id, update_id, date, monthly_target,
        strftime(date, '%Y%m') AS month_date,
        value - lag(value, 1, 0) OVER (PARTITION BY habit_id, date ORDER BY update_id) AS step
    FROM {{entries}}
    JOIN habits USING (habit_id)
    WHERE keyword <> 'dormir' AND monthly_target > 0
),
reached AS (
    FROM steps
    QUALIFY sum(step) OVER (PARTITION BY habit_id, month_date ORDER BY update_id) >= monthly_target
)
SELECT habit_id, month_date, chat_id, min(update_id) AS update_id, arg_min(date, update_id) AS date
FROM reached
GROUP BY habit_id, month_date, chat_id
