-- Distinct articles per seven-day tile and source.
-- uses: article_dates
SELECT CAST(time_bucket(INTERVAL 7 DAY, published_at, TIMESTAMP '2024-01-01') AS DATE) AS tile_start, source,
       count(DISTINCT article_id) AS n_articles
FROM news_articles JOIN article_dates USING (article_id)
WHERE published_at IS NOT NULL
GROUP BY tile_start, source
