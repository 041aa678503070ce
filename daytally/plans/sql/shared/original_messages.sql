-- The typed messages without their resends.
SELECT *
FROM {{typed_messages}}
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY update_id) = 1
