-- Candles over the report period: previous price as open, 5-row high and low.
SELECT ticker_symbol, date_id, lag(price) OVER w AS open,
    CASE WHEN count(*) OVER w5 = 5 THEN max(price) OVER w5 END AS high,
    CASE WHEN count(*) OVER w5 = 5 THEN min(price) OVER w5 END AS low,
    price AS close
FROM @report_period AS p
WINDOW w AS (PARTITION BY ticker_symbol ORDER BY date_id),
       w5 AS (PARTITION BY ticker_symbol ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
