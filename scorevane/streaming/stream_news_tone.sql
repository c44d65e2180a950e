-- The monthly tone of the news, each link counted by its first record.
-- uses: article_first_seen, news_positivity_job
SELECT CAST(date_trunc('month', published_at) AS DATE) AS month, count(*) AS n_urls, avg(positivity) AS mean_positivity,
       count(*) FILTER (positivity > 0) AS n_positive, count(*) FILTER (positivity < 0) AS n_negative
FROM article_first_seen JOIN (SELECT DISTINCT article_id, positivity FROM news_positivity_job) USING (article_id)
WHERE published_at IS NOT NULL
GROUP BY month
