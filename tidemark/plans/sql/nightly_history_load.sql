-- The daily history up to the last nightly load; each day is appended by the first load that sees it.
SELECT *, CASE WHEN date <= DATE '2025-05-30' THEN DATE '2025-05-30'
               WHEN date <= DATE '2025-06-13' THEN DATE '2025-06-13' ELSE DATE '2025-06-30' END AS loaded_on
FROM @backfill_daily_history AS h WHERE date <= DATE '2025-06-30'
