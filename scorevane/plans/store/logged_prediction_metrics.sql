-- Metrics of the sample predictions stored with each run.
WITH lines AS (
    SELECT object_key,
           regexp_replace(unnest(string_split(content, chr(10))[2:]), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line
    FROM store_objects
    WHERE regexp_full_match(object_key, 'runs/[^/]+/[^/]+/artifacts/[^/]+_examples/sample_predictions\.csv')
), pairs AS (
    SELECT object_key, CAST(split_part(line, ',', 1) AS DOUBLE) AS y, CAST(split_part(line, ',', 2) AS DOUBLE) AS guess
    FROM lines WHERE regexp_full_match(line || ',', '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?,){2}')
)
SELECT split_part(object_key, '/', 2) AS experiment_id, split_part(object_key, '/', 3) AS run_id,
       split_part(object_key, '/', 5)[:-10] AS split,
       count(*) AS n_rows, avg((y - guess) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(y - guess)) AS mae,
       if(count(DISTINCT y) > 1, 1 - mse / var_pop(y), if(mae = 0, 1, 0)) AS r2
FROM pairs GROUP BY object_key
