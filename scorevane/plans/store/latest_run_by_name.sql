-- The most recent active run of each name and experiment.
-- uses: run_log_job
WITH held AS (
    SELECT split_part(object_key, '/', 2) AS experiment_id, split_part(object_key, '/', 3) AS run_id,
           count(*) FILTER (regexp_full_match(object_key, 'runs/[^/]+/[^/]+/artifacts/[^/]*\.json')) AS n_json,
           bool_or(regexp_matches(object_key, '^runs/[^/]+/[^/]+/artifacts/model/')) AS model
    FROM store_objects GROUP BY 1, 2
)
SELECT experiment_id, run_name, experiment_name, run_id, start_ms,
       count(*) OVER (PARTITION BY experiment_id, run_name) AS n_runs, n_json AS n_json_artifacts, model AS has_model
FROM run_log_job JOIN held USING (experiment_id, run_id)
WHERE lifecycle_stage = 'active' AND run_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, run_name ORDER BY start_ms DESC NULLS LAST, run_id) = 1
