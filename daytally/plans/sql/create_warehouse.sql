WITH loaded_habits AS (
    FROM habits WHERE coalesce(length(name), 0) <= 50 AND coalesce(length(unit), 0) <= 50
),
loaded AS (
    SELECT 'raw_events' AS table_name, strftime(received_at, '%Y%m') AS period
    FROM raw_events
    WHERE length(data_source) <= 50 AND length(message_id) <= 100 AND length(run_id) <= 255
    UNION ALL
    SELECT 'habits', 'all' FROM loaded_habits
    UNION ALL
    SELECT 'habits_logs', strftime(date, '%Y%m')
    FROM habits_logs SEMI JOIN loaded_habits USING (habit_id)
    UNION ALL
    SELECT 'monthly_progress', month_date
    FROM monthly_progress SEMI JOIN loaded_habits USING (habit_id)
    WHERE length(month_date) <= 6
    UNION ALL
    SELECT 'monthly_report', month_date
    FROM monthly_report SEMI JOIN loaded_habits USING (habit_id)
    WHERE length(month_date) <= 6
)
SELECT table_name, period, count(*) AS row_count
FROM loaded
GROUP BY ALL
