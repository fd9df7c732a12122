-- Daily bars as daily history rows.
SELECT symbol, (year(bar_date) * 10000 + month(bar_date) * 100 + day(bar_date))::BIGINT AS date_id,
    bar_date::DATE AS date, 0 AS hour, close AS price, open AS open_price, close AS close_price,
    round(volume)::BIGINT AS volume, date_trunc('day', bar_date) AS datetime
FROM daily_bars
