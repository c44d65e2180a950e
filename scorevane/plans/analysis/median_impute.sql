-- The scored rows with gaps filled by medians.
WITH scored AS (
    SELECT * EXCLUDE (start_date, year, month, state) FROM feature_rows WHERE NOT isnan(nps)
), cleaned AS (
    -- DuckDB takes isnan to be false for a Parquet column whose statistics show only numbers.
    SELECT if(CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan', NULL, COLUMNS(*)) FROM scored
)
SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), median(COLUMNS(* EXCLUDE (row_id))) OVER ()) FROM cleaned
