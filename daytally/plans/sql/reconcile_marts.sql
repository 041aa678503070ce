WITH facts AS (FROM habits_logs),
totals AS (FROM {{month_totals}} LEFT JOIN habits USING (habit_id)),
expected AS (
    SELECT 'monthly_progress' AS mart, month_date, habit_id, total::DECIMAL(12, 2) AS expected_value
    FROM totals
    UNION ALL
    SELECT
        'monthly_report', month_date, habit_id,
        (round(total * 100 / if(name = 'dormir', days, 1)) / 100)::DECIMAL(12, 2)
    FROM totals
),
stored AS (
    SELECT 'monthly_progress' AS mart, month_date, habit_id, mtd_value AS stored_value
    FROM monthly_progress
    UNION ALL
    SELECT 'monthly_report', month_date, habit_id, final_value FROM monthly_report
)
SELECT mart, month_date, habit_id, stored_value, expected_value, CASE
    WHEN stored.mart IS NULL THEN 'missing'
    WHEN expected.mart IS NULL THEN 'orphan'
    WHEN stored_value IS DISTINCT FROM expected_value THEN 'stale' END AS status
FROM stored
FULL JOIN expected USING (mart, month_date, habit_id)
WHERE status IS NOT NULL
