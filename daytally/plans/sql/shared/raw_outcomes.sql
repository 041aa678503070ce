-- Every raw row with `accepted` or the first reason that rejects it.
WITH messages AS {{raw_messages}}
SELECT raw_event_id, received_at, run_id, readings.chat_id, keyword, CASE
    WHEN NOT is_message THEN 'non_message'
    WHEN text IS NULL THEN 'no_text'
    WHEN sent IS NULL THEN 'no_date'
    WHEN keyword IS NULL THEN 'unrecognised'
    WHEN habit_id IS NULL THEN 'missing_dimension'
    WHEN value IS NULL THEN outcome
    ELSE 'accepted' END AS outcome
FROM {{readings}} AS readings
LEFT JOIN habits ON habits.chat_id = readings.chat_id AND habits.name = readings.keyword
