WITH messages AS (FROM {{raw_messages}} WHERE run_id = 'daily__2026-05-30T02:00'),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY habit_id, date ORDER BY update_id DESC NULLS LAST, raw_event_id
    ) AS place
    FROM {{entries}}
),
facts AS (
    SELECT date, habit_id, coalesce(winners.value, stored.value)::DECIMAL(5, 2) AS value
    FROM habits_logs AS stored
    FULL JOIN (FROM ranked WHERE place = 1) AS winners USING (date, habit_id)
),
fresh AS (FROM {{month_totals}} WHERE month_date = '202605'),
progress AS (
    SELECT month_date, habit_id, total::DECIMAL(12, 2) AS mtd_value FROM fresh
    UNION ALL BY NAME
    FROM monthly_progress ANTI JOIN fresh USING (month_date, habit_id)
)
SELECT
    raw_event_id,
    CASE WHEN place = 1 THEN 'loaded' WHEN place > 1 THEN 'superseded' ELSE 'rejected' END
        AS outcome,
    ranked.habit_id, ranked.date, ranked.value,
    facts.value AS fact_value,
    mtd_value
FROM messages
LEFT JOIN ranked USING (raw_event_id)
LEFT JOIN facts ON facts.habit_id = ranked.habit_id AND facts.date = ranked.date
LEFT JOIN progress
    ON progress.habit_id = ranked.habit_id AND month_date = strftime(ranked.date, '%Y%m')
