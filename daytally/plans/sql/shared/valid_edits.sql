-- The hand edits that name a habit and fit the dimension.
SELECT *
FROM habit_edits
WHERE chat_id IS NOT NULL
    AND length(name) <= 50
    AND coalesce(length(unit), 0) <= 50
    AND coalesce(monthly_target, 0) BETWEEN -2147483648 AND 2147483647
