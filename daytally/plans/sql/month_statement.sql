SELECT habit_id, date, value, chat_id, name, unit, monthly_target
FROM habits_logs
JOIN habits USING (habit_id)
WHERE strftime(date, '%Y%m') = '202605'
