WITH named AS (FROM habits_logs JOIN habits USING (habit_id)),
days AS (
    SELECT chat_id, sleep.value::DOUBLE AS hours, (gym.value > 0)::INTEGER AS trained
    FROM named AS sleep
    JOIN named AS gym USING (chat_id, date)
    WHERE sleep.name = 'dormir' AND sleep.value > 0 AND sleep.value <= 24
        AND gym.name = 'gym' AND gym.value IS NOT NULL
)
SELECT
    chat_id,
    count(*)::INTEGER AS days,
    sum(trained)::INTEGER AS trained_days,
    avg(hours) FILTER (trained = 1) AS sleep_when_trained,
    avg(hours) FILTER (trained = 0) AS sleep_when_not,
    CASE WHEN min(hours) < max(hours) AND min(trained) < max(trained)
        THEN round(corr(hours, trained), 6) END AS correlation
FROM days
GROUP BY chat_id
HAVING count(*) >= 10
