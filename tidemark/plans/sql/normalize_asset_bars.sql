-- Typed asset bars: wall-clock time with the offset dropped, 4-hour slot, zero-filled volume.
WITH t AS (
    SELECT *, TRY_CAST(nullif(regexp_extract(trim(raw_date),
        '^(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?$', 1), '') AS TIMESTAMP) AS bar_ts
    FROM bar_snapshots
)
SELECT run_date, ticker_symbol, source_name, bar_ts,
    date_trunc('day', bar_ts) + to_hours((hour(bar_ts) // 4) * 4) AS slot_ts,
    CASE WHEN open_price::VARCHAR = 'nan' THEN NULL ELSE open_price END AS open_price, -- NaN becomes null
    close_price, coalesce(volume, 0)::BIGINT AS volume,
    TRY_CAST(trim(ingestion_timestamp) AS TIMESTAMP) AS ingested_at
FROM t
