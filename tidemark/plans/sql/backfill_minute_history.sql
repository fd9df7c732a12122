-- Synthetic minutes plus rescaled real minutes, with date and hour.
WITH u AS (
    SELECT * FROM @upsample_minutes AS s
    UNION ALL
    SELECT symbol, bar_time, open * 10, high * 10, low * 10, close * 10, volume FROM minute_bars
)
SELECT *, datetime::DATE AS date, hour(datetime)::INT AS hour FROM u
