-- The news as they come back from CSV.
SELECT article_id, nullif(date_text, '') AS date_text, nullif(source, '') AS source, nullif(title, '') AS title,
       nullif(url, '') AS url, nullif(text, '') AS text
FROM news_articles
