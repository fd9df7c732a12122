-- The impact sentence of each reply, or why there is none.
WITH t AS (
    SELECT *, json_valid(body) AS parses,
        regexp_replace(regexp_replace(CASE WHEN json_valid(body) THEN body ->> '$.candidates[0].content.parts[0].text' END, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS txt
    FROM model_replies
), i AS (
    SELECT *, CASE WHEN http_status = 200 AND parses AND txt <> '' THEN txt END AS impact FROM t
)
SELECT reply_id, article_url, requested_at, impact,
    CASE WHEN impact IS NOT NULL THEN NULL WHEN http_status <> 200 THEN 'http_' || http_status::VARCHAR
         WHEN NOT parses THEN 'bad_json' ELSE 'no_answer' END AS error_class
FROM i
