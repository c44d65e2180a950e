-- Rank correlations with the score within each region.
WITH long AS (
    SELECT state, nps, feature, x
    FROM (SELECT * EXCLUDE (row_id, start_date, month) REPLACE (CAST(year AS DOUBLE) AS year) FROM feature_rows)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (state, nps))))
    WHERE NOT isnan(nps) AND NOT isnan(x) AND state IS NOT NULL
), ranked AS (
    SELECT state, feature,
           rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_nps + count(*) OVER by_nps AS nps_rank
    FROM long
    WINDOW by_x AS (PARTITION BY state, feature ORDER BY x), by_nps AS (PARTITION BY state, feature ORDER BY nps)
)
SELECT state, feature, count(*) AS n, corr(x_rank, nps_rank) AS spearman,
       CAST(row_number() OVER (PARTITION BY state ORDER BY round(abs(spearman), 9) DESC, feature) AS INTEGER) AS rank
FROM ranked
GROUP BY state, feature
HAVING count(DISTINCT x_rank) > 1 AND count(DISTINCT nps_rank) > 1
