-- The text to analyse for each article and the impact question built from it.
WITH t AS (
    SELECT response_id, position,
        coalesce(nullif(content, ''), nullif(description, ''), nullif(title, ''), 'No content available') AS analysed_text
    FROM @flatten_news_pages AS f
)
SELECT response_id, position, analysed_text,
    'Read the following market news and state, in one concise sentence, its likely impact on the gold market.'
        || chr(10) || chr(10) || 'News: ' || analysed_text AS prompt
FROM t
