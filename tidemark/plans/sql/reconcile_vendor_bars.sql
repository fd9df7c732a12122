-- The latest version of each vendor bar with a UTC offset, beside the ticks of the same four hours.
WITH b AS (
    SELECT ticker_symbol, close_price, TRY_CAST(trim(raw_date) AS TIMESTAMPTZ) AS bar_start,
        row_number() OVER (PARTITION BY ticker_symbol, TRY_CAST(trim(raw_date) AS TIMESTAMPTZ) ORDER BY run_date DESC NULLS LAST,
            TRY_CAST(trim(ingestion_timestamp) AS TIMESTAMP) DESC NULLS LAST, close_price DESC NULLS LAST,
            CASE WHEN NOT isnan(open_price) THEN open_price END DESC NULLS LAST, coalesce(volume, 0) DESC) AS version
    FROM bar_snapshots
    WHERE regexp_full_match(trim(raw_date), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)')
), j AS (
    SELECT b.ticker_symbol, b.bar_start, b.close_price AS vendor_close, count(t.price) AS ticks,
        arg_max(t.price, (t.tick_ts, t.msg_offset)) AS tick_close, min(t.price) AS tick_low, max(t.price) AS tick_high
    FROM b LEFT JOIN @valid_ticks AS t ON t.symbol = b.ticker_symbol
        AND t.tick_ts >= b.bar_start::TIMESTAMP AND t.tick_ts < b.bar_start::TIMESTAMP + INTERVAL 4 HOUR
    WHERE b.version = 1 AND b.bar_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, (vendor_close - tick_close) / nullif(tick_close, 0) * 100 AS diff_pct FROM j
