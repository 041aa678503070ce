WITH pauses AS (
    SELECT *, sent - lag(sent) OVER (PARTITION BY chat_id ORDER BY sent) AS pause
    FROM {{typed_messages}}
    WHERE sent IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY chat_id ORDER BY sent) AS sitting
    FROM pauses
)
SELECT
    chat_id,
    to_timestamp(min(sent)) AT TIME ZONE 'UTC' AS started_at,
    to_timestamp(max(sent)) AT TIME ZONE 'UTC' AS ended_at,
    count(*) AS messages,
    count(*) FILTER (contains(text, '✅')) AS done_marks
FROM numbered
GROUP BY chat_id, sitting
