-- How each row of `messages` reads: local day, keyword, number, outcome and value.
WITH tokens AS (
    SELECT
        *,
        (to_timestamp(sent) AT TIME ZONE 'America/Argentina/Buenos_Aires')::DATE AS date,
        CASE
            WHEN contains(text, 'gym') THEN 'gym'
            WHEN contains(text, 'leer') THEN 'leer'
            WHEN contains(text, 'ingles') THEN 'ingles'
            WHEN contains(text, 'dormir') THEN 'dormir' END AS keyword,
        trim(string_split(text, ' ')[2], E' \t\n\f\r' || chr(11)) AS token
    FROM messages
),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(
        token, '[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?'
    ) THEN replace(token, '_', '') END AS digits
    FROM tokens
),
outcomes AS (
    SELECT *, CASE
        WHEN keyword IS NULL THEN 'unrecognised'
        WHEN keyword <> 'dormir' THEN 'ok'
        WHEN regexp_full_match(token, '(?i)[+-]?(nan|inf|infinity)') THEN 'non_finite'
        WHEN digits IS NULL THEN 'zero_fallback'
        WHEN NOT coalesce(isfinite(try_cast(digits AS DOUBLE)), false) THEN 'non_finite'
        WHEN abs(trunc(try_cast(digits AS DOUBLE))) > 999 THEN 'value_out_of_range'
        ELSE 'ok' END AS outcome
    FROM numbers
)
SELECT *, CASE
    WHEN outcome = 'zero_fallback' THEN 0
    WHEN outcome = 'ok' AND keyword = 'dormir' THEN trunc(digits::DOUBLE)::INTEGER
    WHEN outcome = 'ok' THEN contains(text, '✅')::INTEGER END AS value
FROM outcomes
