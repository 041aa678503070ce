WITH facts AS (FROM habits_logs)
SELECT month_date, habit_id, chat_id, monthly_target, final_value, ratio, reason
FROM {{month_results}}
WHERE reason IS NOT NULL
