-- Latest envelope per (published_at, title) of the news topic.
WITH j AS (
    SELECT msg_offset, CASE
        WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON
        WHEN json_valid(value) AND json_type(value) = 'ARRAY' AND json_array_length(value) = 1
             AND json_type(value, '$[0]') = 'OBJECT' THEN (value::JSON) -> '$[0]' END AS e
    FROM news_messages
), f AS (
    SELECT msg_offset, e ->> '$.id' AS message_id, e ->> '$.title' AS title, e ->> '$.source' AS source,
        e ->> '$.description' AS description, e ->> '$.url' AS url, e ->> '$.ingestion_time' AS it,
        CASE WHEN regexp_full_match(e ->> '$.published_at', '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})')
             THEN TRY_CAST(replace(replace(e ->> '$.published_at', 'T', ' '), 'Z', '') AS TIMESTAMP) END AS published_at
    FROM j WHERE e IS NOT NULL
), v AS (
    SELECT *, row_number() OVER (PARTITION BY published_at, title ORDER BY msg_offset DESC) AS rn
    FROM f WHERE (title IS NOT NULL OR description IS NOT NULL) AND published_at IS NOT NULL
)
SELECT published_at, title, message_id, source, description, url, TRY_CAST(trim(it) AS TIMESTAMP) AS ingested_at, msg_offset
FROM v WHERE rn = 1
