WITH nights AS (
    SELECT
        habit_id, date, value,
        median((value * 100)::DOUBLE) OVER (PARTITION BY habit_id) AS middle,
        abs((value * 100)::DOUBLE - middle) AS distance
    FROM habits_logs
    JOIN habits USING (habit_id)
    WHERE name = 'dormir' AND value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY habit_id) >= 10
),
spreads AS (SELECT habit_id, median(distance) AS usual FROM nights GROUP BY habit_id)
SELECT habit_id, date, value, middle / 100 AS median_hours, usual / 100 AS spread
FROM nights
JOIN spreads USING (habit_id)
WHERE distance > 300 AND distance > 5 * usual
