WITH facts AS (FROM habits_logs)
SELECT
    month_date, habit_id,
    CASE WHEN days IS NULL THEN stored.mtd_value ELSE total END::DECIMAL(12, 2) AS mtd_value,
    CASE WHEN days IS NULL THEN last_updated_at ELSE TIMESTAMP '2026-07-01 02:00:00' END
        AS last_updated_at,
    CASE
        WHEN days IS NULL THEN 'kept'
        WHEN stored.habit_id IS NULL THEN 'inserted'
        WHEN stored.mtd_value IS DISTINCT FROM total THEN 'updated'
        ELSE 'unchanged' END AS action
FROM monthly_progress AS stored
FULL JOIN {{month_totals}} USING (month_date, habit_id)
