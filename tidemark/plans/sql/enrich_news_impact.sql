-- Each article with the impact of its latest successful reply, else the error of its latest reply.
WITH p AS (SELECT * FROM @parse_model_replies AS r), ok AS (
    SELECT article_url, impact FROM (
        SELECT *, row_number() OVER (PARTITION BY article_url ORDER BY requested_at DESC, reply_id DESC) AS rn
        FROM p WHERE impact IS NOT NULL) WHERE rn = 1
), last AS (
    SELECT article_url, error_class FROM (
        SELECT *, row_number() OVER (PARTITION BY article_url ORDER BY requested_at DESC, reply_id DESC) AS rn
        FROM p) WHERE rn = 1
)
SELECT f.response_id, f.position, f.title, f.published_at, f.url, ok.impact,
    CASE WHEN ok.impact IS NOT NULL THEN NULL WHEN last.article_url IS NULL THEN 'not_requested' ELSE last.error_class END AS error_class
FROM @flatten_news_pages AS f LEFT JOIN ok ON f.url = ok.article_url LEFT JOIN last ON f.url = last.article_url
