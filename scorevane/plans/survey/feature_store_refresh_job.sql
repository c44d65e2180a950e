-- The typed feature store after a backfill and one refresh.
-- uses: stream_survey_features, household_nearest
SELECT row_id, start_date, f.year, f.month, f.state, code, f.nps, f.* EXCLUDE (row_id, state, year, month, nps),
       (SELECT coalesce(sum(value), 0) FROM household_nearest h WHERE h.year = f.year AND h.month = f.month)
           AS household_sum,
       if(bool_or(start_date >= DATE '2024-12-16') OVER (PARTITION BY f.year, f.month), 2, 1) AS run_no
FROM stream_survey_features f JOIN survey USING (row_id)
