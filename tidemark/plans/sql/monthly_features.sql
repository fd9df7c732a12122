-- Monthly means of the daily history with 3-month averages and volatility, nulls filled by the symbol mean.
WITH h AS (SELECT * FROM @backfill_daily_history AS d), m AS (
    SELECT symbol, date_trunc('month', datetime) AS year_month, avg(open_price) AS open_price,
        avg(close_price) AS close_price, avg(volume) AS volume
    FROM h GROUP BY ALL
), r AS (
    SELECT *,
        CASE WHEN count(close_price) OVER w = 3 THEN avg(close_price) OVER w END AS close_price_ma3,
        CASE WHEN count(volume) OVER w = 3 THEN avg(volume) OVER w END AS volume_ma3,
        CASE WHEN count(close_price) OVER w = 3 THEN stddev_samp(close_price) OVER w END AS close_price_volatility
    FROM m WINDOW w AS (PARTITION BY symbol ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT symbol, year_month,
    coalesce(open_price, avg(open_price) OVER s) AS open_price,
    coalesce(close_price, avg(close_price) OVER s) AS close_price,
    coalesce(volume, avg(volume) OVER s) AS volume,
    coalesce(close_price_ma3, avg(close_price_ma3) OVER s) AS close_price_ma3,
    coalesce(volume_ma3, avg(volume_ma3) OVER s) AS volume_ma3,
    coalesce(close_price_volatility, avg(close_price_volatility) OVER s) AS close_price_volatility
FROM r WINDOW s AS (PARTITION BY symbol)
