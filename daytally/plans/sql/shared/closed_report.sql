-- The report mart after closing May 2026, all or nothing per chat.
WITH facts AS (FROM habits_logs WHERE strftime(date, '%Y%m') = '202605'),
closed AS (FROM {{month_results}} QUALIFY count(reason) OVER (PARTITION BY chat_id) = 0)
SELECT
    month_date, habit_id, closed.final_value,
    monthly_target::DECIMAL(12, 2) AS target_value,
    ratio::DECIMAL(5, 2) AS compliance_ratio,
    CASE WHEN stored.habit_id IS NULL THEN TIMESTAMP '2026-06-01 05:00:00' ELSE created_at END
        AS created_at
FROM closed
LEFT JOIN monthly_report AS stored USING (month_date, habit_id)
UNION ALL BY NAME
FROM monthly_report ANTI JOIN closed USING (month_date, habit_id)
