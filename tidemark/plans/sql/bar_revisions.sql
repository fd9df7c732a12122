-- Per ticker: slots, slots seen in several snapshots, revised slots and the largest close revision.
WITH s AS (
    SELECT ticker_symbol, slot_ts, count(DISTINCT close_price) AS closes, max(close_price) - min(close_price) AS spread,
        count(DISTINCT run_date) AS snapshots
    FROM @normalize_asset_bars AS n WHERE slot_ts IS NOT NULL GROUP BY ALL
)
SELECT ticker_symbol, count(*)::BIGINT AS slots, count(*) FILTER (WHERE snapshots > 1)::BIGINT AS slots_in_several_snapshots,
    count(*) FILTER (WHERE closes > 1)::BIGINT AS revised_slots, max(spread) FILTER (WHERE closes > 1) AS max_revision
FROM s GROUP BY ticker_symbol
