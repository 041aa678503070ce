-- Each distinct typed update that is a message of some chat.
SELECT DISTINCT update_id, chat_id, message.message_id, message.date AS sent, message.text
FROM bot_updates
WHERE chat_id IS NOT NULL AND message IS NOT NULL
