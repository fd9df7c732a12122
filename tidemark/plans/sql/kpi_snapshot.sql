-- Latest values per ticker in the report period and the change over the period.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker_symbol ORDER BY date_id DESC) AS last_rn,
        first_value(price) OVER (PARTITION BY ticker_symbol ORDER BY date_id) AS first_price
    FROM @report_period AS p
)
SELECT ticker_symbol, date_id AS last_date, price AS last_price, change_pct AS last_change_pct,
    index_price AS last_index_price, rate AS last_rate,
    CASE WHEN first_price = 0 THEN NULL ELSE (price - first_price) / first_price * 100 END AS period_change_pct
FROM r WHERE last_rn = 1
