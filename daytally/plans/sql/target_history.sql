WITH moments AS (
    FROM {{valid_edits}}
    QUALIFY row_number() OVER (PARTITION BY chat_id, name, edited_at ORDER BY edit_id DESC) = 1
),
openings AS (
    FROM moments
    WINDOW edits AS (PARTITION BY chat_id, name ORDER BY edited_at)
    QUALIFY row_number() OVER edits = 1
        OR monthly_target IS DISTINCT FROM lag(monthly_target) OVER edits
)
SELECT
    chat_id, name,
    (row_number() OVER periods)::INTEGER AS version,
    edited_at AS valid_from,
    lead(edited_at) OVER periods AS valid_to,
    monthly_target::INTEGER AS monthly_target
FROM openings
WINDOW periods AS (PARTITION BY chat_id, name ORDER BY edited_at)
