-- The latest valid tick per symbol.
SELECT symbol, arg_max(tick_ts, (tick_ts, msg_offset)) AS tick_ts, arg_max(price, (tick_ts, msg_offset)) AS price,
    arg_max(msg_offset, (tick_ts, msg_offset)) AS msg_offset, arg_max(msg_time, (tick_ts, msg_offset)) AS msg_time
FROM @valid_ticks AS v GROUP BY symbol
