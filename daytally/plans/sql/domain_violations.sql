SELECT
    'staged_logs' AS table_name, record_id AS row_id, 'value' AS column_name, 'range' AS rule,
    value AS found
FROM staged_logs WHERE value NOT BETWEEN -999 AND 999
UNION
SELECT 'habit_edits', edit_id, 'name', 'length', length(name)
FROM habit_edits WHERE length(name) > 50
UNION
SELECT 'habit_edits', edit_id, 'unit', 'length', length(unit)
FROM habit_edits WHERE length(unit) > 50
UNION
SELECT 'habit_edits', edit_id, 'monthly_target', 'range', monthly_target
FROM habit_edits WHERE monthly_target NOT BETWEEN -2147483648 AND 2147483647
