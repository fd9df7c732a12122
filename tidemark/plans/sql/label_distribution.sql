-- Share of up and down months per symbol.
WITH c AS (SELECT symbol, trend, count(*)::BIGINT AS months FROM @trend_labels AS t GROUP BY symbol, trend)
SELECT symbol, trend, months, months / sum(months) OVER (PARTITION BY symbol) AS share FROM c
