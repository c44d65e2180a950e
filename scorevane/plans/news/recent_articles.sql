-- The articles since 14 days before 1 February 2025.
-- uses: article_dates
SELECT DISTINCT article_id, published_at, source, title, url
FROM news_articles JOIN article_dates USING (article_id)
WHERE published_at >= TIMESTAMP '2025-01-18 00:00:00'
