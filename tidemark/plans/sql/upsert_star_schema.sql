-- The fact after merging the 2025-05-20 run and then the 2025-06-10 run by (ticker_symbol, date_id).
WITH r1 AS (SELECT * FROM @build_fact_prices[as_of=2025-05-20] AS a),
     r2 AS (SELECT * FROM @build_fact_prices[as_of=2025-06-10] AS b)
SELECT * FROM r2
UNION ALL
SELECT r1.* FROM r1 ANTI JOIN r2 USING (ticker_symbol, date_id)
