WITH ids AS (
    SELECT DISTINCT chat_id, try_cast(message_id AS BIGINT) AS id
    FROM raw_events
    WHERE regexp_full_match(message_id, '[0-9]{1,18}')
)
SELECT
    chat_id,
    id + 1 AS first_missing,
    lead(id) OVER (PARTITION BY chat_id ORDER BY id) - 1 AS last_missing,
    last_missing - id AS missing_count
FROM ids
QUALIFY missing_count > 0
