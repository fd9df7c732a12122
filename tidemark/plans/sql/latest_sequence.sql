-- The latest six scaled months of each symbol, oldest first.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY year_month DESC) AS rn FROM @minmax_scale AS m
)
SELECT symbol, max(year_month) AS last_month, list(features ORDER BY year_month) AS sequence
FROM r WHERE rn <= 6 GROUP BY symbol HAVING count(*) = 6
