-- The JSON documents directly in each run's artifacts folder.
SELECT split_part(object_key, '/', 2) AS experiment_id, split_part(object_key, '/', 3) AS run_id,
       split_part(object_key, '/', 5) AS artifact, content
FROM store_objects
WHERE regexp_full_match(object_key, 'runs/[^/]+/[^/]+/artifacts/[^/]*\.json')
