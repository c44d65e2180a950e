-- Responses and articles per month, with a row for the undated.
-- uses: article_dates
WITH responses AS (
    SELECT CASE WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS month
    FROM survey
), seen AS (
    SELECT month FROM responses UNION SELECT month FROM article_dates
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM seen
    UNION SELECT month FROM seen
)
SELECT month,
       (SELECT count(*) FROM responses r WHERE r.month IS NOT DISTINCT FROM m.month) AS responses,
       (SELECT count(*) FROM article_dates a WHERE a.month IS NOT DISTINCT FROM m.month) AS articles
FROM months m
