-- Metrics of predicting each region's mean training score.
WITH scored AS (
    SELECT state, nps AS y, if(year * 100 + month < 202411, 'train', 'test') AS split
    FROM survey WHERE year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 AND NOT isnan(nps)
), guessed AS (
    SELECT split, y, coalesce(avg(if(split = 'train', y, NULL)) OVER (PARTITION BY state),
                              avg(if(split = 'train', y, NULL)) OVER ()) AS guess
    FROM scored
)
SELECT split,
       count(*) AS n_rows, avg((y - guess) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(y - guess)) AS mae,
       if(count(DISTINCT y) > 1, 1 - mse / var_pop(y), if(mae = 0, 1, 0)) AS r2
FROM guessed WHERE guess IS NOT NULL GROUP BY split
