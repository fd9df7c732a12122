-- Trailing 7- and 30-row price means per ticker over the whole fact, kept for 2025-05-01..2025-05-20 00:00.
WITH m AS (
    SELECT ticker_symbol, date_id, price,
        CASE WHEN count(price) OVER w7 = 7 THEN avg(price) OVER w7 END AS ma_7,
        CASE WHEN count(price) OVER w30 = 30 THEN avg(price) OVER w30 END AS ma_30
    FROM @build_fact_prices AS f
    WINDOW w7 AS (PARTITION BY ticker_symbol ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY ticker_symbol ORDER BY date_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT * FROM m WHERE year(date_id) = 2025 AND date_id BETWEEN TIMESTAMP '2025-05-01' AND TIMESTAMP '2025-05-20'
