-- The 186-slot calendar ending on the run date with the filled IDX500 index and the carried PR-NA rate.
-- params: as_of=2025-05-20
WITH grid AS (
    SELECT g.generate_series AS date_id, row_number() OVER (ORDER BY g.generate_series) - 1 AS pos
    FROM generate_series((DATE '$as_of$' - INTERVAL 30 DAY)::TIMESTAMP, (DATE '$as_of$' + INTERVAL 20 HOUR)::TIMESTAMP, INTERVAL 4 HOUR) AS g
), idx AS (
    SELECT slot_ts AS date_id, index_price, index_volume::DOUBLE AS index_volume
    FROM @resample_index_4h AS r WHERE index_symbol = 'IDX500'
), rate AS (
    SELECT month_start, rate FROM @select_rate_snapshot[as_of=$as_of$] AS s WHERE rate_code = 'PR-NA'
), m0 AS (
    SELECT grid.pos, grid.date_id, idx.index_price, idx.index_volume, rate.rate
    FROM grid LEFT JOIN idx USING (date_id) LEFT JOIN rate ON date_trunc('month', grid.date_id) = rate.month_start
), m1 AS (
    SELECT pos, date_id,
        last_value(rate IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate,
        index_price, index_volume,
        last_value(CASE WHEN index_price IS NOT NULL THEN {'p': pos, 'v': index_price} END IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ip0,
        first_value(CASE WHEN index_price IS NOT NULL THEN {'p': pos, 'v': index_price} END IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ip1,
        last_value(CASE WHEN index_volume IS NOT NULL THEN {'p': pos, 'v': index_volume} END IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS iv0,
        first_value(CASE WHEN index_volume IS NOT NULL THEN {'p': pos, 'v': index_volume} END IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS iv1
    FROM m0
), market AS (
    SELECT pos, date_id, rate,
        CASE WHEN index_price IS NOT NULL THEN index_price WHEN ip0 IS NULL THEN NULL WHEN ip1 IS NULL THEN ip0.v
             ELSE ip0.v + (ip1.v - ip0.v) * (pos - ip0.p) / (ip1.p - ip0.p) END AS index_price,
        CASE WHEN index_volume IS NOT NULL THEN index_volume WHEN iv0 IS NULL THEN NULL WHEN iv1 IS NULL THEN iv0.v
             ELSE iv0.v + (iv1.v - iv0.v) * (pos - iv0.p) / (iv1.p - iv0.p) END AS index_volume
    FROM m1
)
SELECT pos, date_id, index_price, index_volume, rate FROM market
