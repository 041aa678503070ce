-- The title, labels and bar heights of each habit in the stored report mart.
WITH report AS (FROM monthly_report),
shown AS (
    SELECT *, coalesce(ytd_ratio, 0)::DOUBLE AS ytd, coalesce(current_ratio, 0)::DOUBLE AS latest
    FROM {{year_comparison}}
)
SELECT
    habit_id, chat_id, name,
    upper(name[1]) || lower(name[2:]) AS title,
    ytd::VARCHAR || '%' AS ytd_label,
    latest::VARCHAR || '%' AS current_label,
    greatest(trunc(ytd / 100 * 100), 1)::INTEGER AS ytd_height,
    greatest(trunc(latest / 100 * 100), 1)::INTEGER AS current_height
FROM shown
