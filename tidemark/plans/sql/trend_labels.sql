-- Months labelled 1 when the next month's close is strictly higher; the last month is dropped.
SELECT * EXCLUDE (nxt), (nxt > close_price)::INT AS trend FROM (
    SELECT *, lead(close_price) OVER (PARTITION BY symbol ORDER BY year_month) AS nxt FROM @monthly_features AS m
) WHERE nxt IS NOT NULL
