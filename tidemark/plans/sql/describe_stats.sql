-- Per ticker and fact column: count, mean, sample deviation, min, exact quartiles, max.
WITH l AS (
    UNPIVOT (SELECT ticker_symbol, price, volume, index_price, rate, change_pct, change_abs FROM @report_period AS r)
    ON price, volume, index_price, rate, change_pct, change_abs INTO NAME column_name VALUE value
), k AS (
    SELECT DISTINCT ticker_symbol, c.column_name FROM @report_period AS r2,
        (VALUES ('price'), ('volume'), ('index_price'), ('rate'), ('change_pct'), ('change_abs')) AS c(column_name)
)
SELECT k.ticker_symbol, k.column_name, count(l.value)::BIGINT AS n, avg(l.value) AS mean,
    CASE WHEN count(l.value) >= 2 THEN stddev_samp(l.value) END AS std, min(l.value) AS min,
    quantile_cont(l.value, 0.25) AS q25, quantile_cont(l.value, 0.5) AS q50, quantile_cont(l.value, 0.75) AS q75,
    max(l.value) AS max
FROM k LEFT JOIN l USING (ticker_symbol, column_name) GROUP BY ALL
