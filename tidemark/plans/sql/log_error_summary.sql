-- Lines, error lines and an attention flag per log.
SELECT log, count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE lower(line) LIKE '%error%' OR lower(line) LIKE '%exception%' OR lower(line) LIKE '%traceback%')::BIGINT AS error_lines,
    count(*) FILTER (WHERE lower(line) LIKE '%error%' OR lower(line) LIKE '%exception%' OR lower(line) LIKE '%traceback%') > 0 AS has_error
FROM job_logs GROUP BY log
