-- Timely articles per source in the seven-day tiles whose wait is over.
-- uses: article_dates
WITH timely AS (
    SELECT article_id, source, published_at, time_bucket(INTERVAL 7 DAY, published_at, TIMESTAMP '2024-01-01') AS tile
    FROM news_articles JOIN article_dates USING (article_id)
    WHERE loaded_at >= published_at AND loaded_at < published_at + INTERVAL 14 DAY
)
SELECT CAST(tile AS DATE) AS tile_start, source, count(DISTINCT article_id) AS n_articles
FROM timely
WHERE tile + INTERVAL 21 DAY <= (SELECT max(published_at) FROM timely)
GROUP BY tile, source
