-- Stored articles per non-null source.
SELECT source, count(*)::BIGINT AS articles FROM @news_impact_job AS s WHERE source IS NOT NULL GROUP BY source
