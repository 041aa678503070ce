WITH regions AS (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'),
days AS (
    SELECT
        chat_id,
        coalesce(regions.name, 'America/Argentina/Buenos_Aires') AS zone,
        timezone(zone, to_timestamp(sent))::DATE AS own_day,
        timezone('America/Argentina/Buenos_Aires', to_timestamp(sent))::DATE AS home_day
    FROM {{raw_messages}}
    LEFT JOIN chats USING (chat_id)
    LEFT JOIN regions ON regions.name = time_zone
    WHERE sent IS NOT NULL
)
SELECT
    chat_id, zone,
    count(*) AS messages,
    count(*) FILTER (own_day <> home_day) AS other_day,
    count(*) FILTER (month(own_day) <> month(home_day)) AS other_month
FROM days
GROUP BY chat_id, zone
