SELECT
    month_date, habit_id, compliance_ratio,
    count(*) OVER (PARTITION BY month_date, name) AS peers,
    (rank() OVER (PARTITION BY month_date, name ORDER BY compliance_ratio) - 1) * 100 / peers
        AS percentile
FROM monthly_report
JOIN habits USING (habit_id)
WHERE compliance_ratio IS NOT NULL AND name IS NOT NULL
