-- Pairwise-complete Pearson correlations of price, index price and rate per ticker in the report period.
WITH p AS (SELECT * FROM @report_period AS r), pairs AS (
    SELECT ticker_symbol, a.name AS col_a, b.name AS col_b,
        CASE a.name WHEN 'price' THEN price WHEN 'index_price' THEN index_price ELSE rate END AS x,
        CASE b.name WHEN 'price' THEN price WHEN 'index_price' THEN index_price ELSE rate END AS y
    FROM p, (VALUES ('price'), ('index_price'), ('rate')) AS a(name), (VALUES ('price'), ('index_price'), ('rate')) AS b(name)
), s AS (
    SELECT ticker_symbol, col_a, col_b, regr_count(y, x)::BIGINT AS pairs, regr_sxy(y, x) AS sxy,
        regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
    FROM pairs GROUP BY ALL
)
SELECT ticker_symbol, col_a, col_b,
    CASE WHEN pairs >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr, pairs
FROM s
