-- The lake rows of May 2025.
SELECT msg_offset, msg_partition, symbol, tick_ts, price, close, high, low, open, day(tick_ts)::INT AS day
FROM @parse_tick_messages AS p WHERE year(tick_ts) = 2025 AND month(tick_ts) = 5
