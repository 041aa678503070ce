WITH messages AS {{raw_messages}}
SELECT date, habit_id, value
FROM {{loaded_facts}}
