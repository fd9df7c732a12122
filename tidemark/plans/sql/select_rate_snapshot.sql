-- Rates of the latest snapshot on or before the run date, per zone.
-- params: as_of=2025-05-20
WITH e AS (SELECT * FROM policy_rates WHERE run_date <= DATE '$as_of$'),
     c AS (SELECT rate_code, max(run_date) AS snapshot_date FROM e GROUP BY rate_code)
SELECT e.rate_code, date_trunc('month', e.rate_month)::TIMESTAMP AS month_start, e.rate, c.snapshot_date
FROM e JOIN c ON e.rate_code = c.rate_code AND e.run_date = c.snapshot_date
