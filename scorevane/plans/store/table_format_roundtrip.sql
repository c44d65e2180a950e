-- The survey once per file format.
SELECT unnest(['csv', 'parquet', 'json']) AS file_format, * REPLACE (if(isnan(nps), NULL, nps) AS nps) FROM survey
