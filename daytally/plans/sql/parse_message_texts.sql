WITH messages AS {{raw_messages}}
SELECT text, count(*) AS messages, keyword, value, outcome
FROM {{readings}}
WHERE text IS NOT NULL
GROUP BY ALL
