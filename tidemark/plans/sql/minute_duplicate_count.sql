-- Minute bars repeating an earlier timestamp, per symbol.
SELECT symbol, count(*)::BIGINT AS bars, count(DISTINCT bar_time)::BIGINT AS distinct_minutes,
    (count(*) - count(DISTINCT bar_time))::BIGINT AS duplicates
FROM minute_bars GROUP BY symbol
