-- Every collected link with the run that first saw it.
SELECT url, if(min(loaded_at) < TIMESTAMP '2024-10-01', 1, 2) AS run_no
FROM news_articles
WHERE url != ''
GROUP BY url
