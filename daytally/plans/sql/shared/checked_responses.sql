-- Every saved response, with its body as `doc` if that is one JSON object.
SELECT *, coalesce((doc -> '$.ok')::VARCHAR = 'true', false) AS is_ok
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM poll_responses
)
