-- The fixed-width view of the stored modelling table.
-- uses: stream_survey_features, household_nearest
WITH accepted AS (
    SELECT f.*, start_date, code FROM stream_survey_features f JOIN survey USING (row_id)
), balances AS (
    SELECT * FROM household_nearest SEMI JOIN accepted USING (year, month)
    QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY param)
), whole_columns AS (
    UNPIVOT (SELECT bool_and(COLUMNS(* EXCLUDE (state)) IS NOT NULL) FROM accepted) ON COLUMNS(*)
)
SELECT row_id, year, month, nps, 'state_' || state AS state_column,
       if(bool_and(COLUMNS(* EXCLUDE (row_id, state, year, month, nps, start_date, code)) IS NOT NULL) OVER (),
          COLUMNS(* EXCLUDE (row_id, state, year, month, nps, start_date, code)), NULL),
       (SELECT coalesce(sum(value), 0) FROM balances b WHERE b.year = a.year AND b.month = a.month) AS household_sum,
       CAST((SELECT count(*) FROM whole_columns WHERE value) + (SELECT count(DISTINCT param) FROM balances)
            + (SELECT count(DISTINCT state) FROM accepted) AS INTEGER) AS n_columns
FROM accepted a
