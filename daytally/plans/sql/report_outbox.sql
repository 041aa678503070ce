SELECT
    chat_id,
    '202605' AS month_date,
    nullif(trim(email, E' \t\n\f\r' || chr(11)), '') AS recipient,
    '🚀 Tu Reporte Mensual de Hábitos' AS subject,
    CASE
        WHEN left_at < TIMESTAMP '2026-06-01 05:00:00' THEN 'closed'
        WHEN recipient IS NULL THEN 'no_address'
        ELSE 'ready' END AS status
FROM (SELECT DISTINCT chat_id FROM {{habit_layouts}} WHERE name IS NOT NULL)
LEFT JOIN chats USING (chat_id)
