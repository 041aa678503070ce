-- What `report_documents` returns, without the pages.
SELECT
    chat_id,
    count(*)::INTEGER AS habit_count,
    string_agg(title || ': ' || ytd_label || ' / ' || current_label, chr(10) ORDER BY name)
        AS summary
FROM {{habit_layouts}}
WHERE name IS NOT NULL
GROUP BY chat_id
