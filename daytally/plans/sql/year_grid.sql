WITH months AS (
    SELECT
        habit_id,
        month_date[:4]::INTEGER AS year,
        month_date[5:]::INTEGER AS month,
        compliance_ratio AS ratio
    FROM monthly_report
)
SELECT
    habit_id, year, chat_id, name,
    max(ratio) FILTER (month = 1) AS m01, max(ratio) FILTER (month = 2) AS m02,
    max(ratio) FILTER (month = 3) AS m03, max(ratio) FILTER (month = 4) AS m04,
    max(ratio) FILTER (month = 5) AS m05, max(ratio) FILTER (month = 6) AS m06,
    max(ratio) FILTER (month = 7) AS m07, max(ratio) FILTER (month = 8) AS m08,
    max(ratio) FILTER (month = 9) AS m09, max(ratio) FILTER (month = 10) AS m10,
    max(ratio) FILTER (month = 11) AS m11, max(ratio) FILTER (month = 12) AS m12,
    (count(*) FILTER (ratio >= 100))::INTEGER AS months_met,
    first(month ORDER BY ratio DESC, month) FILTER (ratio IS NOT NULL) AS best_month
FROM months
JOIN habits USING (habit_id)
GROUP BY habit_id, year, chat_id, name
