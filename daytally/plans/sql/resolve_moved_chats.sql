SELECT chat_id, status, final_chat_id, hops
FROM {{resolved_moves}}
