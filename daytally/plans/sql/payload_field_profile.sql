WITH RECURSIVE nodes AS (
    SELECT raw_event_id, received_at, NULL::VARCHAR AS path, try_cast(payload AS JSON) AS node
    FROM raw_events
    UNION ALL
    SELECT raw_event_id, received_at, concat_ws('.', path, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
)
SELECT
    strftime(received_at, '%Y%m') AS month_date,
    path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(DISTINCT raw_event_id) AS payloads,
    min(received_at) AS first_received_at
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
