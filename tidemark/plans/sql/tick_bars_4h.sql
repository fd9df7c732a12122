-- Four-hour OHLC bars per symbol.
SELECT symbol, time_bucket(INTERVAL 4 HOUR, tick_ts) AS slot_ts,
    arg_min(price, (tick_ts, msg_offset, msg_partition)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (tick_ts, msg_offset, msg_partition)) AS close, avg(price) AS mean_price, count(*)::BIGINT AS ticks
FROM @valid_ticks AS v GROUP BY ALL
