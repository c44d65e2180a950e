-- What a sync finds in a store that was only backfilled: the accepted responses that were begun later.
-- uses: stream_survey_features
SELECT make_date(f.year, f.month, 1) AS month, count(*) AS n_added,
       CAST(0 AS BIGINT) AS n_withdrawn, CAST(0 AS BIGINT) AS n_corrected, 0 AS n_revised_features
FROM stream_survey_features f JOIN survey USING (row_id)
WHERE start_date >= DATE '2024-12-16'
GROUP BY f.year, f.month
