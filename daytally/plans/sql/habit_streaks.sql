WITH done AS (
    SELECT
        habit_id, date,
        date - (row_number() OVER (PARTITION BY habit_id ORDER BY date))::INTEGER AS anchor
    FROM habits_logs
    JOIN habits USING (habit_id)
    WHERE date <= DATE '2026-06-15'
        AND CASE WHEN name = 'dormir' THEN value >= monthly_target ELSE value > 0 END
),
runs AS (
    SELECT habit_id, count(*)::INTEGER AS days, min(date) AS first_day, max(date) AS last_day
    FROM done
    GROUP BY habit_id, anchor
)
SELECT
    habit_id,
    count(*)::INTEGER AS streaks,
    max(days) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(days) FILTER (last_day = DATE '2026-06-15'), 0) AS current_days
FROM runs
GROUP BY habit_id
