-- The lake: every distinct record decoded, with the tick day as integer partition columns.
SELECT *, year(tick_ts)::INT AS year, month(tick_ts)::INT AS month, day(tick_ts)::INT AS day
FROM @parse_tick_messages AS p
