WITH facts AS (FROM habits_logs),
restated AS (
    SELECT
        *,
        if(name = 'dormir', days, 1) AS divisor,
        (round(total * 100 / divisor) / 100)::DECIMAL(12, 2) AS new_value,
        round(total * 1000000 / nullif(divisor * target_value * 100, 0)) / 100 AS new_ratio
    FROM monthly_report
    JOIN {{month_totals}} USING (month_date, habit_id)
    JOIN habits USING (habit_id)
    WHERE month_date <= '202605'
)
SELECT
    month_date, habit_id,
    restated.final_value AS old_value,
    new_value AS final_value,
    restated.compliance_ratio AS old_ratio,
    new_ratio::DECIMAL(5, 2) AS compliance_ratio
FROM restated
WHERE new_value IS DISTINCT FROM restated.final_value
    AND (total IS NULL OR target_value IS NULL OR abs(new_ratio) <= 999.99)
