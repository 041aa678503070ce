SELECT
    habit_id, date,
    value AS hours,
    (count(*) OVER last_week)::INTEGER AS nights,
    (round(sum(value) OVER last_week * 100 / nights) / 100)::DECIMAL(5, 2) AS mean_hours,
    CASE WHEN monthly_target IS NOT NULL
        THEN sum(greatest(monthly_target - value, 0)) OVER last_week END::DECIMAL(14, 2)
        AS shortfall
FROM habits_logs
JOIN habits USING (habit_id)
WHERE name = 'dormir' AND value > 0 AND value <= 24
WINDOW last_week AS (PARTITION BY habit_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
