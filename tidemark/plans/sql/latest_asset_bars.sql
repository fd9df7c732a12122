-- One current bar per ticker and slot; the latest landed version wins.
WITH s AS (
    SELECT * FROM @normalize_asset_bars AS n WHERE slot_ts IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker_symbol, slot_ts ORDER BY run_date DESC NULLS LAST,
        ingested_at DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn,
        count(DISTINCT (run_date, close_price)) OVER (PARTITION BY ticker_symbol, slot_ts) AS versions
    FROM s
)
SELECT ticker_symbol, slot_ts, open_price, close_price AS price, volume, run_date, versions::BIGINT AS versions
FROM r WHERE rn = 1
