-- The 4-hour fact for a run date: bars, index IDX500 and rate PR-NA on a 186-slot grid.
-- params: as_of=2025-05-20
WITH bars AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker_symbol, slot_ts ORDER BY run_date DESC NULLS LAST,
            ingested_at DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM @normalize_asset_bars AS n
        WHERE slot_ts IS NOT NULL AND run_date <= DATE '$as_of$'
    ) WHERE rn = 1 AND slot_ts BETWEEN (DATE '$as_of$' - INTERVAL 30 DAY)::TIMESTAMP AND (DATE '$as_of$' + INTERVAL 20 HOUR)::TIMESTAMP
), market AS (
    SELECT * FROM @market_grid[as_of=$as_of$] AS mg
), grid AS (
    SELECT pos, date_id FROM market
), spine AS (
    SELECT t.ticker_symbol, grid.pos, grid.date_id FROM (SELECT DISTINCT ticker_symbol FROM bars) AS t CROSS JOIN grid
), p0 AS (
    SELECT spine.*, bars.price, bars.volume::DOUBLE AS volume
    FROM spine LEFT JOIN (SELECT ticker_symbol, slot_ts AS date_id, close_price AS price, volume FROM bars) AS bars
      USING (ticker_symbol, date_id)
), p1 AS (
    SELECT *,
        last_value(CASE WHEN price IS NOT NULL THEN {'p': pos, 'v': price} END IGNORE NULLS) OVER (PARTITION BY ticker_symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp0,
        first_value(CASE WHEN price IS NOT NULL THEN {'p': pos, 'v': price} END IGNORE NULLS) OVER (PARTITION BY ticker_symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pp1,
        last_value(CASE WHEN volume IS NOT NULL THEN {'p': pos, 'v': volume} END IGNORE NULLS) OVER (PARTITION BY ticker_symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv0,
        first_value(CASE WHEN volume IS NOT NULL THEN {'p': pos, 'v': volume} END IGNORE NULLS) OVER (PARTITION BY ticker_symbol ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pv1
    FROM p0
), filled AS (
    SELECT ticker_symbol, pos, date_id,
        CASE WHEN price IS NOT NULL THEN price WHEN pp0 IS NULL THEN NULL WHEN pp1 IS NULL THEN pp0.v
             ELSE pp0.v + (pp1.v - pp0.v) * (pos - pp0.p) / (pp1.p - pp0.p) END AS price,
        CASE WHEN volume IS NOT NULL THEN volume WHEN pv0 IS NULL THEN NULL WHEN pv1 IS NULL THEN pv0.v
             ELSE pv0.v + (pv1.v - pv0.v) * (pos - pv0.p) / (pv1.p - pv0.p) END AS volume
    FROM p1
), kept AS (
    SELECT f.ticker_symbol, f.date_id, f.price, f.volume, m.index_price, m.rate
    FROM filled AS f JOIN market AS m USING (date_id) WHERE f.price IS NOT NULL
), firsts AS (
    SELECT *, first_value(price) OVER (PARTITION BY ticker_symbol ORDER BY date_id) AS p_first FROM kept
)
SELECT ticker_symbol, date_id, price, volume, index_price, rate,
    CASE WHEN p_first = 0 THEN NULL ELSE (price - p_first) / p_first * 100 END AS change_pct,
    price - p_first AS change_abs
FROM firsts
