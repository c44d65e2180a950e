-- All articles per source in the closed seven-day tiles, by what a stream in loaded_at order does with them.
-- uses: article_dates
WITH judged AS (
    SELECT DISTINCT article_id, source, published_at,
           time_bucket(INTERVAL 7 DAY, published_at, TIMESTAMP '2024-01-01') AS tile,
           loaded_at < published_at AS is_ahead, loaded_at >= published_at + INTERVAL 14 DAY AS is_late
    FROM news_articles JOIN article_dates USING (article_id)
)
SELECT CAST(tile AS DATE) AS tile_start, source, count(*) AS n_articles,
       count(*) FILTER (NOT is_late AND NOT is_ahead) AS n_published,
       count(*) FILTER (is_late) AS n_too_late, count(*) FILTER (is_ahead) AS n_dated_ahead,
       CAST(0 AS BIGINT) AS n_missed
FROM judged
WHERE tile + INTERVAL 21 DAY <= (SELECT max(published_at) FROM judged WHERE NOT is_late AND NOT is_ahead)
GROUP BY tile, source
