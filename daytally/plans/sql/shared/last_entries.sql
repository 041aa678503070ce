-- Each habit's last entry of a day among `messages`.
SELECT *
FROM {{entries}}
QUALIFY row_number() OVER (PARTITION BY habit_id, date ORDER BY update_id DESC) = 1
