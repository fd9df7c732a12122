-- Each selected daily bar as 1,440 minutes with a 1/1440 share of its volume.
SELECT symbol, date_trunc('day', bar_date) + to_minutes(m.generate_series) AS datetime, open AS open_price,
    high AS high_price, low AS low_price, close AS close_price, volume / 1440 AS volume
FROM @backfill_range AS r, generate_series(0, 1439) AS m
