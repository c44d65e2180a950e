-- The surveyed regions and months whose window lacks days of weather.
-- uses: nps_by_region_month, weather_days
WITH asked AS (
    SELECT state, year, month, latitude, longitude, responses,
           CAST(make_date(year, month, 1) - INTERVAL 1 MONTH AS DATE) AS start_date,
           last_day(make_date(year, month, 1)) AS end_date
    FROM nps_by_region_month JOIN territories USING (state)
)
SELECT state, year, month, a.latitude, a.longitude, start_date, end_date,
       CAST(end_date - start_date + 1 - count(day) AS INTEGER) AS missing_days, responses
FROM asked a
LEFT JOIN weather_days w
       ON w.latitude = a.latitude AND w.longitude = a.longitude AND day BETWEEN start_date AND end_date
GROUP BY state, year, month, a.latitude, a.longitude, start_date, end_date, responses
HAVING missing_days > 0
