-- Lake rows per day of June 2025.
WITH d AS (SELECT g.generate_series::DATE AS day FROM generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) AS g),
     c AS (SELECT tick_ts::DATE AS day, count(*) AS rows FROM @parse_tick_messages AS p WHERE tick_ts IS NOT NULL GROUP BY ALL)
SELECT d.day, coalesce(c.rows, 0)::BIGINT AS rows, coalesce(c.rows, 0) > 0 AS present FROM d LEFT JOIN c USING (day)
