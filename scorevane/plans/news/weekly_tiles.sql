-- Articles and links per seven-day tile since 1 January 2024.
-- uses: article_dates
WITH articles AS (
    SELECT article_id, url, CAST(published_at AS DATE) AS day FROM news_articles JOIN article_dates USING (article_id)
), tiles AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', max(day), INTERVAL 7 DAY)) AS DATE) AS tile_start,
           max(day) AS latest
    FROM articles
)
SELECT tile_start, least(tile_start + 6, latest) AS tile_end,
       count(DISTINCT article_id) AS n_articles, count(DISTINCT nullif(url, '')) AS n_urls
FROM tiles LEFT JOIN articles ON day BETWEEN tile_start AND tile_start + 6
GROUP BY tile_start, latest
