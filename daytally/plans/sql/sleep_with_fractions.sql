WITH messages AS {{raw_messages}}
SELECT
    habit_id, date,
    try_cast(round(try_cast(coalesce(digits, '0') AS DECIMAL(38, 30)), 2) AS DECIMAL(5, 2))
        AS hours,
    value AS whole_hours
FROM {{entries}}
WHERE keyword = 'dormir' AND hours IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY habit_id, date ORDER BY update_id DESC) = 1
