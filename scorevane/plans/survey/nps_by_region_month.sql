-- The mean score per region and month.
SELECT state, year, month, count(*) AS responses,
       count(nps) FILTER (NOT isnan(nps)) AS scored, avg(nps) FILTER (NOT isnan(nps)) AS mean_nps
FROM survey
WHERE year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 AND state IS NOT NULL
GROUP BY state, year, month
