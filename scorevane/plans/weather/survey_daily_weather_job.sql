-- Each response once per day of its month that has weather.
-- uses: weather_days
SELECT row_id, day, state, year, month, if(isnan(nps), NULL, nps) AS nps, w.* EXCLUDE (latitude, longitude, day, response_id)
FROM survey s
JOIN territories t USING (state)
JOIN weather_days w
  ON w.latitude = t.latitude AND w.longitude = t.longitude AND year(day) = s.year AND month(day) = s.month
WHERE s.year >= 1000
