WITH counted AS (
    SELECT strftime(received_at, '%Y%m') AS month_date, chat_id, count(*) AS est_rows
    FROM raw_events
    GROUP BY ALL
)
SELECT
    month_date, chat_id,
    (sum(est_rows) OVER (PARTITION BY month_date))::BIGINT AS month_rows,
    est_rows
FROM counted
QUALIFY est_rows * 100 >= month_rows
