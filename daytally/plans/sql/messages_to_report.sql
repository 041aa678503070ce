WITH messages AS {{raw_messages}},
facts AS {{last_entries}},
report AS (
    SELECT month_date, habit_id, CASE WHEN reason IS NULL THEN ratio END AS compliance_ratio
    FROM {{month_results}}
)
FROM {{year_comparison}}
