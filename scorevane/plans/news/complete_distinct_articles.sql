-- The distinct records that lack no field.
SELECT date_text, source, title, url, count(*) AS copies
FROM news_articles
WHERE date_text || source || title || url IS NOT NULL
GROUP BY date_text, source, title, url
