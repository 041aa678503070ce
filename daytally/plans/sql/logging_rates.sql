-- What `chat_segments` returns, without the segments.
WITH facts AS (FROM habits_logs JOIN habits USING (habit_id)),
calendar AS (
    SELECT
        chat_id,
        avg((value > 0)::INTEGER) FILTER (name IN ('gym', 'leer', 'ingles')) AS done_share,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM facts
    GROUP BY chat_id
    HAVING count(DISTINCT facts.date) >= 14
)
SELECT
    chat_id,
    coalesce(avg(coalesce(logged, 0)) FILTER (isodow(date) <= 5), 0) AS weekday_rate,
    coalesce(avg(coalesce(logged, 0)) FILTER (isodow(date) > 5), 0) AS weekend_rate,
    coalesce(any_value(done_share), 0) AS done_rate
FROM calendar
LEFT JOIN (SELECT DISTINCT chat_id, date, 1 AS logged FROM facts) USING (chat_id, date)
GROUP BY chat_id
