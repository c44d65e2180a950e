-- The weather of each place over a month and the month before it.
-- uses: weather_days
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', day) + to_months(unnest([0, 1])) AS DATE) AS month FROM weather_days
)
SELECT latitude, longitude, month, CAST(count(*) AS INTEGER) AS n_days,
       avg(temp_max) AS temp_max_avg, avg(temp_min) AS temp_min_avg, avg(precipitation) AS precipitation_sum,
       avg(wind_speed_max) AS wind_speed_max_avg, avg(humidity_max) AS humidity_max_avg,
       avg(humidity_mean) AS humidity_mean_avg, avg(cloudcover) AS cloudcover_avg,
       avg(solar_radiation) AS solar_radiation_sum, avg(snowfall) AS snowfall_sum,
       CAST(count(*) FILTER (weathercode = 0) AS INTEGER) AS days_clear,
       CAST(count(*) FILTER (weathercode IN (1, 2, 3)) AS INTEGER) AS days_cloudy,
       CAST(count(*) FILTER (weathercode IN (45, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82)) AS INTEGER)
           AS days_rain_drizzle,
       CAST(count(*) FILTER (weathercode IN (48, 71, 73, 75, 77, 85, 86)) AS INTEGER) AS days_snow
FROM months JOIN weather_days ON day BETWEEN month - INTERVAL 1 MONTH AND last_day(month)
GROUP BY latitude, longitude, month
