-- The coded rows of the monthly price sheets, typed.
SELECT CAST(strptime(sheet, '%m(%Y)') AS DATE) AS month, row_no, code,
       regexp_replace(region_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS strict_name,
       regexp_replace(strict_name, '[\t-\r\x85\pZ]+', ' ', 'g') AS loose_name,
       try_cast(regexp_extract(replace(regexp_replace(COLUMNS('^(cpi|food|nonfood|services)$'), '[\t-\r\x85\pZ]', '', 'g'), ',', '.'),
                               '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS "\1"
FROM price_sheets
WHERE code IS NOT NULL AND regexp_full_match(sheet, '(0[1-9]|1[0-2])\(\d{4}\)')
