WITH grouped AS (
    SELECT
        month_date AS month, chat_id, compliance_ratio AS ratio,
        CASE WHEN name IN ('gym', 'leer', 'ingles', 'dormir') THEN name ELSE 'other' END AS kind
    FROM monthly_report
    JOIN habits USING (habit_id)
)
SELECT
    coalesce(month, 'all') AS month_date,
    coalesce(kind, 'all') AS habit_group,
    count(*) AS reports,
    count(DISTINCT chat_id) AS chats,
    count(ratio) AS rated,
    count(*) FILTER (ratio >= 100) AS met,
    (round(sum(ratio) * 100 / count(ratio)) / 100)::DECIMAL(5, 2) AS mean_ratio
FROM grouped
GROUP BY CUBE (month, kind)
