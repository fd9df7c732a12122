-- Distinct landed articles with their UTC fetch day.
SELECT DISTINCT year(fetched_at AT TIME ZONE 'UTC')::INT AS year, month(fetched_at AT TIME ZONE 'UTC')::INT AS month,
    day(fetched_at AT TIME ZONE 'UTC')::INT AS day, title, description, content, published_at, source, url
FROM @flatten_news_pages AS f
