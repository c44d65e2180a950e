-- The weather cache after a first run up to June 2024 and a second over all months.
-- uses: survey_weather_features
SELECT DISTINCT state, year, month, if(year * 100 + month < 202407, 1, 2) AS run_no,
       temp_max_avg, temp_min_avg, precipitation_sum, wind_speed_max_avg, humidity_max_avg,
       humidity_mean_avg, cloudcover_avg, solar_radiation_sum, snowfall_sum,
       days_clear, days_cloudy, days_rain_drizzle, days_snow
FROM survey JOIN survey_weather_features USING (row_id)
WHERE days_clear IS NOT NULL
