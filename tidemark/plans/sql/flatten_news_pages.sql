-- One row per article of each page with status 'ok'.
WITH e AS (
    SELECT response_id, fetched_at, language, articles, generate_subscripts(articles, 1) AS i
    FROM news_pages WHERE status = 'ok' AND articles IS NOT NULL
)
SELECT response_id, (i - 1)::INT AS position, fetched_at, language, articles[i].title AS title,
    coalesce(articles[i].description, '') AS description, coalesce(articles[i].content, '') AS content,
    articles[i].publishedAt AS published_at, articles[i].source.name AS source, articles[i].url AS url
FROM e
