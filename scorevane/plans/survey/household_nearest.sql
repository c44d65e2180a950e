-- Each indicator's observation nearest to each surveyed month.
-- uses: household_series
WITH months AS (
    SELECT year, month, make_date(year, month, 1) AS probe, count(*) AS responses
    FROM survey WHERE year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 GROUP BY year, month
)
SELECT year, month, param, obs_date, value, responses
FROM months JOIN household_series ON abs(obs_date - probe) >= 0
QUALIFY row_number() OVER (
    PARTITION BY year, month, param
    ORDER BY abs(obs_date - probe), obs_date, if(obs_date <= probe, -row_no, row_no)) = 1
