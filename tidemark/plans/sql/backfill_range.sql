-- Daily bars of the 365 days before each symbol's first minute bar (or before 2025-07-01).
WITH f AS (SELECT symbol, min(bar_time)::DATE AS first_day FROM minute_bars GROUP BY symbol),
     d AS (SELECT daily_bars.*, coalesce(f.first_day, DATE '2025-07-01') - INTERVAL 1 DAY AS end_day
           FROM daily_bars LEFT JOIN f USING (symbol))
SELECT symbol, bar_date, open, high, low, close, volume FROM d
WHERE bar_date::DATE >= (end_day - INTERVAL 365 DAY)::DATE AND bar_date::DATE <= end_day::DATE
