-- The score by region and kind of weather on the day a response was begun.
-- uses: weather_days
SELECT state,
       CASE WHEN weathercode IN (95, 96, 99) THEN 'storm'
            WHEN weathercode IN (45, 48, 55, 56, 57, 63, 65, 66, 67, 73, 75, 80, 81, 82, 85, 86) THEN 'disruptive'
            WHEN weathercode IS NOT NULL THEN 'calm'
            ELSE 'unknown' END AS kind,
       count(*) AS responses, CAST(count(DISTINCT start_date) AS INTEGER) AS n_days, avg(nps) AS mean_nps
FROM survey
JOIN territories t USING (state)
LEFT JOIN weather_days w ON w.latitude = t.latitude AND w.longitude = t.longitude AND day = start_date
WHERE NOT isnan(nps)
GROUP BY state, kind
