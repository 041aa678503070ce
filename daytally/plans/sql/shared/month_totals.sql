-- The sum and number of each habit's values per month of `facts`.
SELECT strftime(date, '%Y%m') AS month_date, habit_id, sum(value) AS total, count(value) AS days
FROM facts
GROUP BY ALL
