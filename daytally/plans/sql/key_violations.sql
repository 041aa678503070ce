WITH keyed AS (
    SELECT
        'staged_logs' AS table_name, habit_id AS owner_id, date::VARCHAR AS key_text,
        record_id AS row_id
    FROM staged_logs
    UNION ALL
    SELECT 'habit_edits', chat_id, name, edit_id FROM habit_edits
    UNION ALL
    SELECT 'bot_updates', chat_id, message.message_id::VARCHAR, update_id
    FROM bot_updates WHERE message IS NOT NULL
)
SELECT
    table_name, owner_id, key_text,
    CASE WHEN owner_id IS NULL OR key_text IS NULL THEN 'null_key' ELSE 'repeated' END AS problem,
    count(*) AS row_count,
    count(DISTINCT row_id) AS distinct_records
FROM keyed
GROUP BY table_name, owner_id, key_text
HAVING problem = 'null_key' OR row_count > 1
