-- The policy rate and the mean exchange rates of each response's month.
WITH policy AS (
    SELECT * FROM key_rates QUALIFY row_number() OVER (PARTITION BY month_text ORDER BY row_no DESC) = 1
), quotes AS (
    SELECT year(quote_date) AS year, month(quote_date) AS month,
           avg(usd) FILTER (NOT isnan(usd)) AS usd, avg(yen) FILTER (NOT isnan(yen)) AS yen,
           avg(eur) FILTER (NOT isnan(eur)) AS eur, avg(cny) FILTER (NOT isnan(cny)) AS cny
    FROM exchange_rates GROUP BY 1, 2
)
SELECT row_id, if(isnan(key_rate), NULL, key_rate) AS key_rate, usd, yen, eur, cny
FROM survey s
LEFT JOIN policy ON month_text = s.month || '.' || if(s.year >= 1000, s.year, NULL)
LEFT JOIN quotes q ON q.year = s.year AND q.month = s.month
