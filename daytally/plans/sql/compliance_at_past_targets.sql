WITH facts AS (FROM habits_logs),
targets AS (
    SELECT
        month_date, habit_id, edit_id, total,
        CASE WHEN habits.name = 'dormir' THEN days ELSE 1 END AS divisor,
        CASE WHEN edit_id IS NULL THEN habits.monthly_target ELSE edits.monthly_target END AS target
    FROM {{month_totals}}
    JOIN habits USING (habit_id)
    LEFT JOIN {{valid_edits}} AS edits
        ON edits.chat_id = habits.chat_id AND edits.name = habits.name
        AND edited_at < strptime(month_date, '%Y%m') + INTERVAL 1 MONTH + INTERVAL 5 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY month_date, habit_id ORDER BY edited_at DESC, edit_id DESC
    ) = 1
)
SELECT
    month_date, habit_id, edit_id,
    target::INTEGER AS target_value,
    (round(total * 10000 / nullif(divisor * target, 0)) / 100)::DECIMAL(12, 2) AS compliance_ratio
FROM targets
