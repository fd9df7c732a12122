-- Article records of the topic lines (an object, or each object of an array) that carry text.
WITH j AS (
    SELECT msg_offset, value, CASE WHEN json_valid(value) THEN json_type(value) END AS t FROM news_messages
), r AS (
    SELECT msg_offset, value::JSON AS r FROM j WHERE t = 'OBJECT'
    UNION ALL
    SELECT msg_offset, unnest(json_extract(value, '$[*]')) AS r FROM j WHERE t = 'ARRAY'
)
SELECT msg_offset, r ->> '$.id' AS id, r ->> '$.title' AS title, r ->> '$.description' AS description,
    r ->> '$.content' AS content, r ->> '$.published_at' AS published_at, r ->> '$.source' AS source,
    r ->> '$.url' AS url, r ->> '$.ingestion_time' AS ingestion_time
FROM r
WHERE r ->> '$.title' IS NOT NULL OR r ->> '$.description' IS NOT NULL OR r ->> '$.content' IS NOT NULL
