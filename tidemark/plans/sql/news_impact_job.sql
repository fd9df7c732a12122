-- The article store: the last write per (published_at, title) of the enriched articles.
WITH e AS (
    SELECT f.*, en.impact, en.error_class
    FROM @flatten_news_pages AS f JOIN @enrich_news_impact AS en USING (response_id, position)
), k AS (
    SELECT *, CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})')
        THEN TRY_CAST(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS pts
    FROM e
), r AS (
    SELECT *, row_number() OVER (PARTITION BY pts, title ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn FROM k
)
SELECT pts AS published_at, title, description, content, source, url, impact, error_class FROM r WHERE rn = 1
