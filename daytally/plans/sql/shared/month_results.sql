-- Each habit's final value and ratio per month of `facts`.
-- Whole numbers are divided once and rounded to whole hundredths, which is exact in doubles.
SELECT
    month_date, habit_id, chat_id, monthly_target,
    (round(total * 100 / divisor) / 100)::DECIMAL(12, 2) AS final_value,
    (round(total * 10000 / nullif(divisor * monthly_target, 0)) / 100)::DECIMAL(12, 2) AS ratio,
    CASE
        WHEN monthly_target = 0 AND total IS NOT NULL THEN 'zero_target'
        WHEN abs(ratio) > 999.99 THEN 'ratio_overflow' END AS reason
FROM (
    SELECT *, CASE WHEN name = 'dormir' THEN days ELSE 1 END AS divisor
    FROM {{month_totals}}
    JOIN habits USING (habit_id)
)
