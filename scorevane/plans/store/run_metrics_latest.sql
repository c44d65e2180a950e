-- The last good line of each metric file.
WITH lines AS (
    SELECT object_key,
           regexp_replace(unnest(string_split(content, chr(10))), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line
    FROM store_objects WHERE regexp_full_match(object_key, 'runs/[^/]+/[^/]+/metrics/.+', 's')
)
SELECT split_part(object_key, '/', 2) AS experiment_id, split_part(object_key, '/', 3) AS run_id,
       array_to_string(string_split(object_key, '/')[5:], '/') AS metric,
       nullif(CAST(split_part(line, ' ', 2) AS DOUBLE), 'NaN') AS value,
       CAST(split_part(line, ' ', 3) AS BIGINT) AS step,
       CAST(split_part(line, ' ', 1) AS BIGINT) AS logged_ms,
       count(*) OVER (PARTITION BY object_key) AS n_points
FROM lines
WHERE regexp_full_match(line, '[+-]?\d+ (nan|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) [+-]?\d+')
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY step DESC, logged_ms DESC, value DESC NULLS LAST) = 1
