-- The price-lag run with the smallest usable rmse per series; ties to the newest, then the greatest run id.
SELECT series_key, run_id, experiment_id, rmse, window_size, target_shift, fine_tune_month, created_at, model_path FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY rmse ASC, created_at DESC, run_id DESC) AS rn
    FROM model_runs WHERE model_kind = 'price_lag' AND rmse IS NOT NULL AND NOT isnan(rmse)
) WHERE rn = 1
