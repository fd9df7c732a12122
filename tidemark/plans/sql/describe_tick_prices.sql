-- Exact per-symbol price statistics with linearly interpolated quartiles.
SELECT symbol, count(*)::BIGINT AS n, avg(price) AS mean,
    CASE WHEN count(*) >= 2 THEN stddev_samp(price) END AS std, min(price) AS min,
    quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75,
    max(price) AS max
FROM @valid_ticks AS v GROUP BY symbol
