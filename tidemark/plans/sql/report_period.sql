-- The fact rows of the report period.
SELECT * FROM @build_fact_prices AS f
WHERE year(date_id) = 2025 AND date_id BETWEEN TIMESTAMP '2025-05-01' AND TIMESTAMP '2025-05-20'
