-- The first collected record of each link.
-- uses: article_dates
SELECT url, article_id, loaded_at, published_at, source, title,
       count(DISTINCT article_id) OVER (PARTITION BY url) AS sightings
FROM news_articles JOIN article_dates USING (article_id)
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY loaded_at, article_id) = 1
