-- The panel of known regions and months. Rates and weather are those of any of its responses.
-- uses: price_sheet_rows, survey_rate_features, survey_weather_features
WITH panel AS (
    SELECT state, year, month, count(*) AS responses, avg(nps) FILTER (NOT isnan(nps)) AS mean_nps, min(row_id) AS row_id,
           min(coalesce(if(year = 2025, price_name_2025, NULL), price_name, state)) AS name
    FROM survey JOIN territories USING (state)
    WHERE year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
    GROUP BY state, year, month
)
SELECT state, year, panel.month, responses, mean_nps, cpi, food, nonfood, services, key_rate, usd, yen, eur, cny,
       temp_max_avg, temp_min_avg, precipitation_sum, wind_speed_max_avg, humidity_max_avg,
       humidity_mean_avg, cloudcover_avg, solar_radiation_sum, snowfall_sum,
       days_clear, days_cloudy, days_rain_drizzle, days_snow
FROM panel
JOIN survey_rate_features USING (row_id)
JOIN survey_weather_features USING (row_id)
LEFT JOIN price_sheet_rows p
       ON year(p.month) = year AND month(p.month) = panel.month AND name IN (strict_name, loose_name)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY name = strict_name DESC, row_no) = 1
