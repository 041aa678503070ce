SELECT
    chat_id,
    received_at AS last_seen_at,
    received_at + INTERVAL 72 HOUR AS alert_at,
    lead(received_at) OVER (PARTITION BY chat_id ORDER BY received_at) AS returned_at
FROM (SELECT DISTINCT chat_id, received_at FROM raw_events)
QUALIFY coalesce(returned_at, max(received_at) OVER ()) > alert_at
