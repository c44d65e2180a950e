-- Slopes along each feature's curve of mean scores.
WITH long AS (
    SELECT state, nps, feature, x
    FROM (SELECT * EXCLUDE (row_id, start_date, month) REPLACE (CAST(year AS DOUBLE) AS year) FROM feature_rows)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (state, nps))))
    WHERE NOT isnan(nps) AND NOT isnan(x)
), points AS (
    SELECT feature, x, avg(nps) AS y FROM long GROUP BY feature, x
), slopes AS (
    SELECT feature, x - lag(x) OVER curve AS a, lead(x) OVER curve - x AS b,
           (y - lag(y) OVER curve) / a AS s_previous, (lead(y) OVER curve - y) / b AS s_next,
           CASE WHEN a IS NULL THEN s_next WHEN b IS NULL THEN s_previous
                ELSE (a * s_next + b * s_previous) / (a + b) END AS slope
    FROM points WINDOW curve AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) AS n_points, avg(abs(slope)) AS avg_abs_elasticity, median(slope) AS median_elasticity
FROM slopes GROUP BY feature HAVING count(*) > 1
