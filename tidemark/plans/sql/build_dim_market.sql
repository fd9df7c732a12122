-- Filled index volume per kept slot of the 2025-05-20 fact, numbered in time order.
SELECT row_number() OVER (ORDER BY k.date_id)::INT AS market_id, k.date_id, m.index_volume
FROM (SELECT DISTINCT date_id FROM @build_fact_prices AS f) AS k LEFT JOIN @market_grid AS m USING (date_id)
