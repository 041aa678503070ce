WITH closed AS (SELECT chat_id FROM chats WHERE left_at < TIMESTAMP '2026-06-01 00:00:00'),
owned AS (SELECT habit_id FROM habits SEMI JOIN closed USING (chat_id)),
marked AS (
    SELECT 'raw_events' AS table_name, chat_id IN (FROM closed) AS goes FROM raw_events
    UNION ALL SELECT 'habits', chat_id IN (FROM closed) FROM habits
    UNION ALL SELECT 'habits_logs', habit_id IN (FROM owned) FROM habits_logs
    UNION ALL SELECT 'monthly_progress', habit_id IN (FROM owned) FROM monthly_progress
    UNION ALL SELECT 'monthly_report', habit_id IN (FROM owned) FROM monthly_report
)
SELECT table_name, count(*) FILTER (goes) AS removed_rows, count(*) FILTER (NOT goes) AS kept_rows
FROM marked
GROUP BY table_name
