-- Monthly price changes by symbol, policy rate and move of the rate in that month.
WITH m AS (SELECT symbol, year_month::DATE AS month, close_price FROM @monthly_features),
r AS (SELECT rate_code, month_start::DATE AS month, rate FROM @select_rate_snapshot),
p AS (
    SELECT a.symbol, a.month, (a.close_price - b.close_price) / b.close_price * 100 AS change
    FROM m AS a JOIN m AS b ON b.symbol = a.symbol AND b.month = a.month - INTERVAL 1 MONTH
    WHERE b.close_price <> 0 AND a.close_price IS NOT NULL
), s AS (
    SELECT a.rate_code, a.month, CASE WHEN a.rate > b.rate THEN 'rise' WHEN a.rate < b.rate THEN 'cut' ELSE 'hold' END AS rate_move
    FROM r AS a JOIN r AS b ON b.rate_code = a.rate_code AND b.month = a.month - INTERVAL 1 MONTH
    WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL
)
SELECT symbol, rate_code, rate_move, count(*) AS months, avg(change) AS mean_change_pct, avg((change > 0)::INT) AS up_share
FROM p JOIN s USING (month) GROUP BY ALL
