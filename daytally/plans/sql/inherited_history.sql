SELECT final_chat_id AS chat_id, name, date, value, habits.chat_id AS from_chat_id, hops
FROM habits_logs
JOIN habits USING (habit_id)
JOIN {{resolved_moves}} USING (chat_id)
WHERE name IS NOT NULL AND final_chat_id IS NOT NULL
QUALIFY hops > 0
    AND row_number() OVER (PARTITION BY final_chat_id, name, date ORDER BY hops, habit_id) = 1
