-- One article per (published_at, title) over both feeds: the latest write, with the content of the latest page.
WITH w AS (
    SELECT CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})')
                THEN TRY_CAST(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS published_at,
        title, description, content, source, url, fetched_at AS written, 0 AS topic, response_id AS seq, position
    FROM @flatten_news_pages
    UNION ALL
    SELECT published_at, title, description, NULL, source, url, msg_time, 1, msg_offset, 0 FROM @valid_envelopes
), k AS (
    SELECT *, row_number() OVER (PARTITION BY published_at, title ORDER BY written DESC, topic DESC, seq DESC, position DESC) AS rn,
        row_number() OVER (PARTITION BY published_at, title, topic ORDER BY written DESC, seq DESC, position DESC) AS rf
    FROM w WHERE published_at IS NOT NULL AND title IS NOT NULL
), replied AS (
    SELECT article_url AS url, max_by(impact, (requested_at, reply_id)) FILTER (impact IS NOT NULL) AS impact,
        max_by(coalesce(error_class, ''), (requested_at, reply_id)) AS error_class
    FROM @parse_model_replies GROUP BY article_url
)
SELECT k.published_at, k.title, k.description, p.content, k.source, k.url, r.impact,
    CASE WHEN r.impact IS NOT NULL THEN NULL WHEN r.url IS NULL THEN 'not_requested' ELSE r.error_class END AS error_class
FROM k LEFT JOIN k AS p ON p.published_at = k.published_at AND p.title = k.title AND p.topic = 0 AND p.rf = 1
LEFT JOIN replied AS r ON r.url = k.url
WHERE k.rn = 1
