-- The time and the month keys of each article.
WITH texts AS (
    SELECT DISTINCT article_id, regexp_replace(date_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text FROM news_articles
)
SELECT article_id,
       if(regexp_full_match(text, '\d\d\.\d\d\.\d{4}( \d\d:\d\d)?|\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\dZ?)?'),
          try_strptime(text, ['%d.%m.%Y %H:%M', '%d.%m.%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ']),
          NULL) AS published_at,
       CAST(date_trunc('month', published_at) AS DATE) AS month,
       last_day(month) AS month_end,
       CAST(month - INTERVAL 1 MONTH AS DATE) AS previous_month,
       strftime(month, '%Y-%m') AS month_label
FROM texts
