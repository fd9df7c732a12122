-- Every silence of a topic partition of over four minutes, with the ticks of that time that came later.
WITH t AS (
    SELECT DISTINCT topic, msg_partition, msg_time FROM tick_messages
), s AS (
    SELECT topic, msg_partition, msg_time AS silent_from,
        lead(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_time) AS silent_to
    FROM t
), p AS (
    SELECT * FROM @parse_tick_messages WHERE valid AND msg_time::TIMESTAMP > tick_ts + INTERVAL 4 MINUTE
)
SELECT s.topic, s.msg_partition, s.silent_from, s.silent_to,
    (epoch_us(s.silent_to) - epoch_us(s.silent_from)) / 1e6 AS silent_seconds, count(p.tick_ts) AS recovered_ticks
FROM s LEFT JOIN p ON p.topic = s.topic AND p.msg_partition = s.msg_partition
    AND p.tick_ts > s.silent_from::TIMESTAMP AND p.tick_ts < s.silent_to::TIMESTAMP
WHERE s.silent_to > s.silent_from + INTERVAL 4 MINUTE
GROUP BY ALL
