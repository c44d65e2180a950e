-- The first 50,000 responses.
SELECT * REPLACE (if(isnan(nps), NULL, nps) AS nps) FROM survey ORDER BY row_id LIMIT 50000
