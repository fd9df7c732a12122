-- Train, validation and test by time per symbol.
WITH s AS (
    SELECT symbol, end_month, row_number() OVER (PARTITION BY symbol ORDER BY end_month) AS i,
        floor(count(*) OVER (PARTITION BY symbol) * 0.8) AS t
    FROM @sliding_sequences AS q
)
SELECT symbol, end_month,
    CASE WHEN i > t THEN 'test' WHEN i <= floor(t * 0.9) THEN 'train' ELSE 'validation' END AS split
FROM s
