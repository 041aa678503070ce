SELECT
    month_date, name, chat_id, compliance_ratio,
    (rank() OVER (PARTITION BY month_date, name ORDER BY compliance_ratio DESC))::INTEGER AS rank,
    count(*) OVER (PARTITION BY month_date, name) AS competitors
FROM monthly_report
JOIN habits USING (habit_id)
WHERE compliance_ratio IS NOT NULL AND target_value > 0 AND is_active IS NOT FALSE
    AND name IN ('gym', 'leer', 'ingles', 'dormir')
QUALIFY rank <= 10
