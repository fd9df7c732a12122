-- Valid ticks of every distinct record for the live chart.
SELECT msg_offset, msg_partition, symbol, tick_ts, price FROM @parse_tick_messages AS p WHERE valid
