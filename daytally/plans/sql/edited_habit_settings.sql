-- What `load_habits` returns, without the ids.
WITH latest AS (
    FROM {{valid_edits}}
    QUALIFY row_number() OVER (
        PARTITION BY chat_id, name ORDER BY edited_at DESC, edit_id DESC
    ) = 1
)
SELECT
    chat_id, name, latest.unit,
    latest.monthly_target::INTEGER AS monthly_target,
    coalesce(latest.is_active, true) AS is_active,
    habit_id IS NULL AS is_new
FROM latest LEFT JOIN habits USING (chat_id, name)
UNION ALL
SELECT chat_id, name, unit, monthly_target, is_active, false
FROM habits ANTI JOIN latest USING (chat_id, name)
