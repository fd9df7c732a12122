-- English articles mentioning any of the search phrases, ignoring case.
SELECT response_id, position, title, description, content, published_at, source, url
FROM @flatten_news_pages AS f
WHERE language = 'en' AND (
    coalesce(contains(lower(title), 'bullion') OR contains(lower(title), 'central bank') OR contains(lower(title), 'spot metal'), false)
    OR coalesce(contains(lower(description), 'bullion') OR contains(lower(description), 'central bank') OR contains(lower(description), 'spot metal'), false)
    OR coalesce(contains(lower(content), 'bullion') OR contains(lower(content), 'central bank') OR contains(lower(content), 'spot metal'), false))
