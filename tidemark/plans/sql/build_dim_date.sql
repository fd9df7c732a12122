-- Calendar parts of every slot kept by the 2025-05-20 fact.
SELECT DISTINCT date_id, day(date_id)::INT AS day, month(date_id)::INT AS month, year(date_id)::INT AS year,
    hour(date_id)::INT AS hour, year(date_id)::VARCHAR || 'Q' || quarter(date_id)::VARCHAR AS quarter
FROM @build_fact_prices AS f
