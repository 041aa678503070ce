WITH messages AS {{new_polled_messages}},
facts AS {{loaded_facts}},
fresh AS (FROM {{month_totals}} WHERE month_date = '202606')
SELECT
    month_date, habit_id,
    total::DECIMAL(12, 2) AS mtd_value,
    TIMESTAMP '2026-07-01 02:00:00' AS last_updated_at
FROM fresh
UNION ALL BY NAME
FROM monthly_progress ANTI JOIN fresh USING (month_date, habit_id)
