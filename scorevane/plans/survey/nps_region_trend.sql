-- The least-squares line through each region's monthly means of 2024.
-- uses: nps_by_region_month
SELECT state, CAST(count(*) AS INTEGER) AS n_months, CAST(sum(scored) AS BIGINT) AS responses,
       covar_pop(mean_nps, month) / nullif(var_pop(month), 0) AS slope,
       avg(mean_nps) - slope * avg(month - 1) AS intercept
FROM nps_by_region_month
WHERE year = 2024 AND scored > 0
GROUP BY state
