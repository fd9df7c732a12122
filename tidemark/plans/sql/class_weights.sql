-- Balanced class weights per symbol over training and validation sequences.
WITH j AS (
    SELECT q.symbol, q.label FROM @sliding_sequences AS q JOIN @chronological_split AS c USING (symbol, end_month)
    WHERE c.split IN ('train', 'validation')
), c AS (SELECT symbol, label, count(*)::BIGINT AS rows FROM j GROUP BY ALL)
SELECT symbol, label, rows, sum(rows) OVER (PARTITION BY symbol) / (count(*) OVER (PARTITION BY symbol) * rows) AS weight
FROM c
