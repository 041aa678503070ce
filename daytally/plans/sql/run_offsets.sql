WITH runs AS (
    SELECT
        run_id,
        min(polled_at) AS first_poll,
        count(*) AS responses,
        count(*) FILTER (NOT is_ok) AS failed_responses
    FROM {{checked_responses}}
    GROUP BY run_id
),
batches AS (
    SELECT run_id, count(*) AS size, max(update_id) AS highest_id
    FROM {{polled_updates}}
    GROUP BY run_id
)
SELECT
    run_id, responses, failed_responses,
    coalesce(size, 0) AS updates,
    max(highest_id) OVER (ORDER BY first_poll, run_id) + 1 AS next_offset
FROM runs
LEFT JOIN batches USING (run_id)
