WITH running AS (
    SELECT *, count(value) OVER so_far AS days, sum(value) OVER so_far AS total
    FROM habits_logs
    JOIN habits USING (habit_id)
    WINDOW so_far AS (PARTITION BY habit_id, strftime(date, '%Y%m') ORDER BY date)
)
SELECT
    habit_id, date,
    days::INTEGER AS days_logged,
    total::DECIMAL(12, 2) AS mtd_value,
    (round(total * 10000 / nullif(if(name = 'dormir', days, 1) * monthly_target, 0)) / 100)
        ::DECIMAL(12, 2) AS pct_of_target
FROM running
