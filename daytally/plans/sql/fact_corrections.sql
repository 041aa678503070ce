WITH messages AS {{raw_messages}},
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY habit_id, date ORDER BY update_id) AS previous
    FROM {{entries}}
)
SELECT
    habit_id, date,
    count(*) AS entries,
    arg_min(value, update_id) AS first_value,
    arg_max(value, update_id) AS final_value,
    count(*) FILTER (value <> previous) AS changes
FROM steps
GROUP BY habit_id, date
HAVING count(*) > 1
