-- Hourly index bars to 4-hour buckets: mean price, summed volume, bar count.
WITH d AS (SELECT DISTINCT * FROM index_bars), t AS (
    SELECT *, TRY_CAST(nullif(regexp_extract(trim(date),
        '^(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?$', 1), '') AS TIMESTAMP) AS bar_ts
    FROM d
)
SELECT index_symbol, date_trunc('day', bar_ts) + to_hours((hour(bar_ts) // 4) * 4) AS slot_ts,
    avg(index_price) AS index_price, coalesce(sum(index_volume), 0)::BIGINT AS index_volume, count(*)::BIGINT AS bars
FROM t WHERE bar_ts IS NOT NULL GROUP BY ALL
