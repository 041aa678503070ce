SELECT
    raw_event_id, chat_id, run_id,
    outcome AS reason,
    CASE WHEN outcome IN ('missing_dimension', 'non_finite', 'value_out_of_range') THEN keyword END
        AS keyword
FROM {{raw_outcomes}}
WHERE outcome <> 'accepted'
