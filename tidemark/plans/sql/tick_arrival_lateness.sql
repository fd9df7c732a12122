-- Valid ticks, late ticks (over an hour) and the largest lateness in seconds per symbol and tick day.
WITH t AS (
    SELECT symbol, tick_ts, date_diff('second', tick_ts, msg_time AT TIME ZONE 'UTC') AS late_s FROM @valid_ticks AS v
)
SELECT symbol, tick_ts::DATE AS tick_day, count(*)::BIGINT AS ticks, count(*) FILTER (WHERE late_s > 3600)::BIGINT AS late_ticks,
    max(late_s)::BIGINT AS max_lateness_s
FROM t GROUP BY ALL
