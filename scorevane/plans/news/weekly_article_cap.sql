-- The first 20 links of each seven-day tile.
-- uses: article_first_seen
SELECT CAST(time_bucket(INTERVAL 7 DAY, published_at, TIMESTAMP '2024-01-01') AS DATE) AS tile_start,
       CAST(row_number() OVER (PARTITION BY tile_start ORDER BY loaded_at, article_id) AS INTEGER) AS rank,
       article_id, url, title, published_at
FROM article_first_seen
WHERE published_at >= TIMESTAMP '2024-01-01'
QUALIFY rank <= 20
