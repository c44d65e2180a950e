-- The verdict on each response.
-- uses: survey_price_features
SELECT row_id,
       CASE WHEN NOT coalesce(year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12, false) THEN 'bad_month'
            WHEN nps IS NULL OR isnan(nps) THEN 'no_score'
            WHEN state IS NULL OR state NOT IN (SELECT state FROM territories) THEN 'unknown_state'
            WHEN matched_by = 'none' THEN 'no_prices'
            ELSE 'accepted' END AS verdict
FROM survey JOIN survey_price_features USING (row_id)
