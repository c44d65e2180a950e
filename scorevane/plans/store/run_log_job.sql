-- One row per run that has a meta file.
-- uses: run_params, run_metrics_latest
WITH split AS (
    SELECT object_key, string_split(coalesce(content, ''), chr(10)) AS lines
    FROM store_objects WHERE regexp_full_match(object_key, 'runs/[^/]+/([^/]+/)?meta\.yaml')
), lines AS (
    SELECT object_key, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
), entries AS (
    SELECT object_key, regexp_extract(line, '^([^:]*):', 1) AS key,
           regexp_replace(substr(line, length(key) + 2), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM lines QUALIFY row_number() OVER (PARTITION BY object_key, key ORDER BY line_no DESC) = 1
), metas AS (
    SELECT split_part(object_key, '/', 2) AS experiment_id, split_part(object_key, '/', 3) AS run_id,
           len(string_split(object_key, '/')) = 4 AS of_run,
           map(list(key), list(regexp_replace(nullif(text, 'null'), '^''(.*)''$', '\1'))) AS meta
    FROM entries GROUP BY object_key
)
SELECT experiment_id, run_id,
       (SELECT e.meta['name'] FROM metas e WHERE e.experiment_id = r.experiment_id AND NOT e.of_run) AS experiment_name,
       meta['run_name'] AS run_name, meta['lifecycle_stage'] AS lifecycle_stage,
       try_cast(meta['status'] AS INTEGER) AS status,
       try_cast(meta['start_time'] AS BIGINT) AS start_ms, try_cast(meta['end_time'] AS BIGINT) AS end_ms,
       end_ms - start_ms AS duration_ms,
       (SELECT count(*) FROM run_params p WHERE (p.experiment_id, p.run_id) = (r.experiment_id, r.run_id)) AS n_params,
       (SELECT count(*) FROM run_metrics_latest m WHERE (m.experiment_id, m.run_id) = (r.experiment_id, r.run_id))
           AS n_metrics
FROM metas r WHERE of_run
