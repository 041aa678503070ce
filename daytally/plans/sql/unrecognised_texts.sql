WITH phrases AS (
    SELECT
        strftime(received_at, '%Y%m') AS month_date,
        trim(regexp_replace(lower(text), '[[:space:]]+', ' ', 'g'), ' ') AS phrase,
        count(DISTINCT chat_id) AS chats,
        count(*) AS messages
    FROM {{raw_messages}}
    WHERE NOT regexp_matches(text, 'gym|leer|ingles|dormir')
    GROUP BY ALL
)
SELECT
    month_date,
    (row_number() OVER (PARTITION BY month_date ORDER BY chats DESC, messages DESC, phrase))
        ::INTEGER AS rank,
    phrase, chats, messages,
    regexp_matches(phrase, 'gym|leer|ingles|dormir') AS matches_if_lowered
FROM phrases
WHERE phrase <> ''
QUALIFY rank <= 20
