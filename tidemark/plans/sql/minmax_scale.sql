-- The six features scaled to [0, 1] per symbol over its labelled months (constant gives 0).
WITH t AS (SELECT * FROM @trend_labels AS l), b AS (
    SELECT *,
        min(open_price) OVER s AS a1, max(open_price) OVER s AS b1, min(close_price) OVER s AS a2, max(close_price) OVER s AS b2,
        min(volume) OVER s AS a3, max(volume) OVER s AS b3, min(close_price_ma3) OVER s AS a4, max(close_price_ma3) OVER s AS b4,
        min(volume_ma3) OVER s AS a5, max(volume_ma3) OVER s AS b5,
        min(close_price_volatility) OVER s AS a6, max(close_price_volatility) OVER s AS b6
    FROM t WINDOW s AS (PARTITION BY symbol)
)
SELECT symbol, year_month, [
    CASE WHEN b1 > a1 THEN (open_price - a1) / (b1 - a1) ELSE 0.0 END,
    CASE WHEN b2 > a2 THEN (close_price - a2) / (b2 - a2) ELSE 0.0 END,
    CASE WHEN b3 > a3 THEN (volume - a3) / (b3 - a3) ELSE 0.0 END,
    CASE WHEN b4 > a4 THEN (close_price_ma3 - a4) / (b4 - a4) ELSE 0.0 END,
    CASE WHEN b5 > a5 THEN (volume_ma3 - a5) / (b5 - a5) ELSE 0.0 END,
    CASE WHEN b6 > a6 THEN (close_price_volatility - a6) / (b6 - a6) ELSE 0.0 END] AS features, trend
FROM b
