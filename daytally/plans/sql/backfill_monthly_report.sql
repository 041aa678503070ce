WITH facts AS (FROM habits_logs)
SELECT
    month_date, habit_id, final_value,
    monthly_target::DECIMAL(12, 2) AS target_value,
    ratio::DECIMAL(5, 2) AS compliance_ratio
FROM {{month_results}}
WHERE reason IS NULL
