WITH messages AS {{new_polled_messages}}
SELECT date, habit_id, value
FROM {{loaded_facts}}
