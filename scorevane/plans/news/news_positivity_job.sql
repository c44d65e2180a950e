-- The text to classify and the positivity of each article.
WITH trimmed AS (
    SELECT article_id, url, [s FOR s IN tone_scores IF NOT isnan(s.score)] AS scores,
           nullif(regexp_replace(COLUMNS('^(title|text|snippet|descr|description)$'),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS "\1"
    FROM news_articles
)
SELECT article_id, url, concat_ws('. ', title, coalesce(text, snippet, descr, description)) AS model_text,
       round_even(coalesce([s.score FOR s IN scores IF lower(s.label) = 'positive'][-1], 0)
                  - coalesce([s.score FOR s IN scores IF lower(s.label) = 'negative'][-1], 0), 4) AS positivity
FROM trimmed
