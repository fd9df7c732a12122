-- Six-month windows of scaled features labelled with the trend of the month after them.
WITH s AS (
    SELECT symbol, year_month, trend,
        list(features) OVER (PARTITION BY symbol ORDER BY year_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS sequence,
        lag(year_month) OVER (PARTITION BY symbol ORDER BY year_month) AS end_month
    FROM @minmax_scale AS m
)
SELECT symbol, end_month, sequence, trend AS label FROM s WHERE len(sequence) = 6
