-- Years (newest first), first and last bar and bar count per symbol of the daily bars.
SELECT symbol, list_sort(list(DISTINCT year(bar_date)::INT), 'DESC') AS years, min(bar_date) AS first_bar,
    max(bar_date) AS last_bar, count(*)::BIGINT AS bars
FROM daily_bars GROUP BY symbol
