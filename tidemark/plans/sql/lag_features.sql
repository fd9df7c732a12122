-- Thirty lags and the price thirty ticks ahead per symbol for May 2025.
WITH m AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY tick_ts, msg_offset, msg_partition, topic) - 1 AS pos,
        count(*) OVER (PARTITION BY symbol) AS n
    FROM @valid_ticks AS v
    WHERE tick_ts >= TIMESTAMP '2025-05-01' AND tick_ts < TIMESTAMP '2025-06-01'
), l AS (
    SELECT symbol, tick_ts, msg_offset, pos, n,
        list(price) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS back,
        lead(price, 30) OVER (PARTITION BY symbol ORDER BY pos) AS target
    FROM m
)
SELECT symbol, tick_ts, msg_offset, list_reverse(back) AS lags, target
FROM l WHERE pos >= 30 AND pos + 30 <= n - 1
