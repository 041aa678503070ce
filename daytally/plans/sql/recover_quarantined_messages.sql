WITH messages AS {{raw_messages}},
added AS (
    SELECT DISTINCT chat_id, name AS keyword
    FROM {{valid_edits}} ANTI JOIN habits USING (chat_id, name)
)
SELECT chat_id, keyword AS name, date, value::DECIMAL(5, 2) AS value, update_id
FROM {{readings}} AS readings
JOIN added USING (chat_id, keyword)
WHERE date IS NOT NULL AND readings.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chat_id, keyword, date ORDER BY update_id DESC) = 1
