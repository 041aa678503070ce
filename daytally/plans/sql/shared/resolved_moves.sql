-- Walks backward from the end of every chain; a chat that is never reached leads into a loop.
WITH RECURSIVE reached AS (
    SELECT chat_id, CASE WHEN moved_to IS NULL THEN chat_id END AS final_chat_id, 0 AS steps
    FROM chats
    WHERE moved_to IS NULL OR moved_to NOT IN (SELECT chat_id FROM chats)
    UNION ALL
    SELECT chats.chat_id, final_chat_id, steps + 1
    FROM chats
    JOIN reached ON chats.moved_to = reached.chat_id
)
SELECT
    chat_id,
    CASE
        WHEN steps IS NULL THEN 'loop'
        WHEN final_chat_id IS NULL THEN 'dead_end'
        WHEN steps = 0 THEN 'current'
        ELSE 'moved' END AS status,
    final_chat_id,
    CASE WHEN final_chat_id IS NOT NULL THEN steps END AS hops
FROM chats
LEFT JOIN reached USING (chat_id)
