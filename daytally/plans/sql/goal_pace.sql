WITH facts AS (FROM habits_logs WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-15'),
goals AS (
    SELECT
        *,
        CASE WHEN name = 'dormir' THEN days ELSE 1 END AS divisor,
        CASE WHEN name = 'dormir' THEN 1 ELSE 2 END AS factor
    FROM habits
    LEFT JOIN {{month_totals}} USING (habit_id)
    WHERE monthly_target > 0 AND is_active IS NOT FALSE
)
SELECT
    habit_id, chat_id,
    (round(total * 100 / divisor) / 100)::DECIMAL(12, 2) AS so_far,
    (round(total * 100 * factor / divisor) / 100)::DECIMAL(12, 2) AS projected,
    CASE
        WHEN total IS NULL THEN 'no_data'
        WHEN name IS DISTINCT FROM 'dormir' AND total >= monthly_target THEN 'reached'
        WHEN total * factor >= monthly_target * divisor THEN 'on_pace'
        ELSE 'behind' END AS status
FROM goals
