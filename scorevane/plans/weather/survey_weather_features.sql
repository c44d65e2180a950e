-- The weather features of each response.
-- uses: weather_window_stats
SELECT row_id,
       temp_max_avg, temp_min_avg, precipitation_sum, wind_speed_max_avg, humidity_max_avg,
       humidity_mean_avg, cloudcover_avg, solar_radiation_sum, snowfall_sum,
       days_clear, days_cloudy, days_rain_drizzle, days_snow
FROM survey s
LEFT JOIN territories t USING (state)
LEFT JOIN weather_window_stats w
       ON w.latitude = t.latitude AND w.longitude = t.longitude AND year(w.month) = s.year AND month(w.month) = s.month
