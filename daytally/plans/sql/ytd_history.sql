WITH running AS (
    SELECT
        month_date, habit_id, compliance_ratio,
        sum(compliance_ratio) OVER this_year AS total,
        count(compliance_ratio) OVER this_year AS months,
        strftime(strptime(month_date, '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS month_before
    FROM monthly_report
    WINDOW this_year AS (PARTITION BY habit_id, month_date[:4] ORDER BY month_date)
)
SELECT
    running.month_date, running.habit_id, running.compliance_ratio,
    (round(total * 100 / months) / 100)::DECIMAL(5, 2) AS ytd_ratio,
    months::INTEGER AS ytd_months,
    (running.compliance_ratio - earlier.compliance_ratio)::DECIMAL(6, 2) AS ratio_change
FROM running
LEFT JOIN monthly_report AS earlier
    ON earlier.habit_id = running.habit_id AND earlier.month_date = month_before
