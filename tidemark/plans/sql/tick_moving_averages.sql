-- Trailing 7- and 30-tick means per symbol over the whole history.
SELECT symbol, tick_ts, msg_offset, price,
    CASE WHEN count(price) OVER w7 = 7 THEN avg(price) OVER w7 END AS ma_7,
    CASE WHEN count(price) OVER w30 = 30 THEN avg(price) OVER w30 END AS ma_30
FROM @valid_ticks AS v
WINDOW w7 AS (PARTITION BY symbol ORDER BY tick_ts, msg_offset, msg_partition, topic ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY tick_ts, msg_offset, msg_partition, topic ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
