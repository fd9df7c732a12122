-- Distinct tick records that do not decode to a valid tick (reason wording is free, so it is not compared).
SELECT DISTINCT ON (r.topic, r.msg_partition, r.msg_offset) r.topic, r.msg_partition, r.msg_offset, r.msg_key, r.msg_time, r.value
FROM tick_messages AS r
JOIN @parse_tick_messages AS p USING (topic, msg_partition, msg_offset)
WHERE NOT p.valid
