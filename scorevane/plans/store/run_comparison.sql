-- The finished runs side by side.
-- uses: run_log_job
WITH settings AS (
    SELECT experiment_id, run_id, map(list(param), list(value)) AS p FROM run_params GROUP BY 1, 2
), scores AS (
    SELECT experiment_id, run_id, map(list(metric), list(value)) AS m FROM run_metrics_latest GROUP BY 1, 2
)
SELECT experiment_id, run_id, run_name, duration_ms, p['n_estimators'] AS n_estimators, p['max_depth'] AS max_depth,
       m['train_rmse'] AS train_rmse, m['train_mae'] AS train_mae, m['train_r2'] AS train_r2,
       m['test_rmse'] AS test_rmse, m['test_mae'] AS test_mae, m['test_r2'] AS test_r2,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY test_rmse NULLS LAST, run_id) AS INTEGER) AS rank
FROM run_log_job LEFT JOIN settings USING (experiment_id, run_id) LEFT JOIN scores USING (experiment_id, run_id)
WHERE status = 3 AND lifecycle_stage = 'active'
