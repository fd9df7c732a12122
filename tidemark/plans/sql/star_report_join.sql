-- The merged fact joined to its date dimension: base rows of the report.
SELECT ticker_symbol, date_id, price, index_price, rate, change_pct, year(date_id)::INT AS year,
    year(date_id)::VARCHAR || 'Q' || quarter(date_id)::VARCHAR AS quarter
FROM @upsert_star_schema AS f
