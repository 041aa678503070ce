WITH messages AS {{original_messages}},
facts AS {{loaded_facts}},
touched AS (SELECT strftime(date, '%Y%m') AS month_date, habit_id FROM {{entries}})
SELECT month_date, habit_id, total::DECIMAL(12, 2) AS mtd_value
FROM {{month_totals}} SEMI JOIN touched USING (month_date, habit_id)
UNION ALL
SELECT month_date, habit_id, mtd_value
FROM monthly_progress ANTI JOIN touched USING (month_date, habit_id)
