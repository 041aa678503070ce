-- Each habit's mean ratio from January to May 2026 in `report`, and its ratio for May.
SELECT
    habit_id, chat_id, name,
    (round(sum(compliance_ratio) * 100 / count(compliance_ratio)) / 100)::DECIMAL(5, 2)
        AS ytd_ratio,
    max(CASE WHEN month_date = '202605' THEN compliance_ratio ELSE 0 END)::DECIMAL(5, 2)
        AS current_ratio
FROM report
JOIN habits USING (habit_id)
WHERE month_date BETWEEN '202601' AND '202605'
GROUP BY habit_id, chat_id, name
