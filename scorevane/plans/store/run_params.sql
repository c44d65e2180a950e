-- The parameters of all runs.
SELECT split_part(object_key, '/', 2) AS experiment_id, split_part(object_key, '/', 3) AS run_id,
       array_to_string(string_split(object_key, '/')[5:], '/') AS param, content AS value
FROM store_objects
WHERE regexp_full_match(object_key, 'runs/[^/]+/[^/]+/params/.+', 's')
