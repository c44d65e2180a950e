-- The parts of each object's key, and the table format it implies.
SELECT object_key,
       regexp_replace(object_key, '/?[^/]*$', '') AS folder,
       string_split(object_key, '/')[-1] AS file_name,
       lower(regexp_extract(ltrim(file_name, '.'), '\.[^.]*$')) AS extension,
       CASE WHEN extension IN ('.csv', '.parquet', '.json') THEN extension[2:]
            WHEN extension IN ('.xlsx', '.xls') THEN 'excel' END AS file_format,
       size_bytes / 1048576 AS size_mb, modified_at
FROM store_objects
