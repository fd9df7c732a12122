-- The ten newest stored articles with display date, escaped link and impact.
WITH s AS (SELECT * FROM @news_impact_job AS j), r AS (
    SELECT *, row_number() OVER (ORDER BY published_at DESC NULLS LAST, title ASC NULLS LAST) AS rank FROM s
)
SELECT rank::INT AS rank, published_at, strftime(published_at, '%d/%m/%Y %H:%M') AS date_text, title, source,
    CASE WHEN url IS NULL THEN '' ELSE '<a href="' || replace(replace(replace(replace(replace(url, '&', '&amp;'), '<', '&lt;'),
        '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '" target="_blank">Read the article</a>' END AS link, impact
FROM r WHERE rank <= 10
