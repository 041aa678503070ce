WITH edits AS (
    SELECT chat_id, edited_message.message_id, edited_message.text AS new_text, true AS found
    FROM bot_updates
    QUALIFY row_number() OVER (
        PARTITION BY chat_id, edited_message.message_id ORDER BY update_id DESC
    ) = 1
),
messages AS (
    SELECT
        chat_id, update_id, sent, found IS NOT NULL AS was_edited,
        CASE WHEN found THEN new_text ELSE text END AS text
    FROM {{original_messages}}
    LEFT JOIN edits USING (chat_id, message_id)
)
SELECT habit_id, date, value::DECIMAL(5, 2) AS value, was_edited
FROM {{last_entries}}
