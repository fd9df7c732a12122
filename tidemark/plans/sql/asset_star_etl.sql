-- The stored fact after the batch job ran for 2025-05-20 and then 2025-06-10.
SELECT * FROM @upsert_star_schema AS f
