WITH habit_ids AS (
    SELECT 'staged_logs' AS table_name, habit_id FROM staged_logs
    UNION ALL SELECT 'habits_logs', habit_id FROM habits_logs
    UNION ALL SELECT 'monthly_progress', habit_id FROM monthly_progress
    UNION ALL SELECT 'monthly_report', habit_id FROM monthly_report
),
chat_ids AS (
    SELECT 'habits' AS table_name, chat_id FROM habits
    UNION ALL SELECT 'habit_edits', chat_id FROM habit_edits
    UNION ALL SELECT 'raw_events', chat_id FROM raw_events
),
missing AS (
    SELECT table_name, 'habit_id' AS column_name, habit_id AS missing_id
    FROM habit_ids ANTI JOIN habits USING (habit_id)
    UNION ALL
    SELECT table_name, 'chat_id', chat_id
    FROM chat_ids ANTI JOIN chats USING (chat_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM missing
WHERE missing_id IS NOT NULL
GROUP BY ALL
