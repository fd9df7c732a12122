-- Valid and invalid tick records per symbol in May 2025, and whether 61 valid ticks exist.
SELECT symbol, count(*) FILTER (WHERE valid)::BIGINT AS valid_ticks, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid,
    count(*) FILTER (WHERE valid) >= 61 AS passed
FROM @parse_tick_messages AS p
WHERE symbol IS NOT NULL
  AND CASE WHEN valid THEN tick_ts ELSE (msg_time AT TIME ZONE 'UTC') END >= TIMESTAMP '2025-05-01'
  AND CASE WHEN valid THEN tick_ts ELSE (msg_time AT TIME ZONE 'UTC') END < TIMESTAMP '2025-06-01'
GROUP BY symbol
