-- The household sheet as a long series.
WITH cells AS (
    SELECT row_no, param, CAST(try_strptime(header, 'd%Y_%m_%d') AS DATE) AS obs_date, if(isnan(cell), NULL, cell) AS value
    FROM household_sheet UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d\d{4}_\d\d_\d\d$')))
)
SELECT row_no, obs_date, param,
       left(trim(regexp_replace(translate(param, '/\', '÷÷'), '[\t-\r\x85\pZ]+', ' ', 'g')), 120) AS label, value
FROM cells
WHERE param IS NOT NULL AND obs_date IN (SELECT obs_date FROM cells WHERE value IS NOT NULL)
