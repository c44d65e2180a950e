-- The quotes nearest to the day on which each response was begun.
WITH quotes AS (
    SELECT quote_date,
           avg(usd) FILTER (NOT isnan(usd)) AS usd, avg(yen) FILTER (NOT isnan(yen)) AS yen,
           avg(eur) FILTER (NOT isnan(eur)) AS eur, avg(cny) FILTER (NOT isnan(cny)) AS cny
    FROM exchange_rates WHERE quote_date IS NOT NULL GROUP BY 1
), matched AS (
    SELECT row_id, start_date,
           (SELECT quote_date FROM quotes ORDER BY abs(quote_date - start_date), quote_date LIMIT 1) AS nearest
    FROM survey
)
SELECT row_id, start_date, quote_date, usd, yen, eur, cny
FROM matched LEFT JOIN quotes ON quote_date = if(start_date IS NULL, NULL, nearest)
