-- The accepted responses with their price, rate and weather features.
-- uses: survey_validation, survey_price_features, survey_rate_features, survey_weather_features
SELECT * EXCLUDE (verdict, matched_by)
FROM (SELECT row_id, state, year, month, nps FROM survey)
JOIN survey_validation USING (row_id)
JOIN survey_price_features USING (row_id)
JOIN survey_rate_features USING (row_id)
JOIN survey_weather_features USING (row_id)
WHERE verdict = 'accepted'
