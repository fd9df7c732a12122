-- The spot price at, four hours after and a day after the publication of each stored article.
WITH t AS (
    SELECT tick_ts, msg_offset, price FROM @parse_tick_messages WHERE valid AND symbol = 'AUX-SPOT'
), first AS (
    SELECT tick_ts, arg_min(price, msg_offset) AS price FROM t GROUP BY tick_ts
), latest AS (
    SELECT tick_ts, arg_max(price, msg_offset) AS price FROM t GROUP BY tick_ts
), p AS (
    SELECT s.published_at, s.title, s.source, s.impact, a.price AS price_at, b.price AS price_4h, c.price AS price_24h
    FROM @news_impact_job AS s
    ASOF LEFT JOIN latest AS a ON s.published_at >= a.tick_ts
    ASOF LEFT JOIN first AS b ON s.published_at + INTERVAL 4 HOUR <= b.tick_ts
    ASOF LEFT JOIN first AS c ON s.published_at + INTERVAL 24 HOUR <= c.tick_ts
)
SELECT *, (price_4h - price_at) / nullif(price_at, 0) * 100 AS change_4h_pct,
    (price_24h - price_at) / nullif(price_at, 0) * 100 AS change_24h_pct
FROM p
