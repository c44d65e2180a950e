-- The newest answer to each request.
WITH judged AS (
    SELECT *, coalesce(length(body), 0) + coalesce(octet_length(workbook), 0) > 0 AS answered FROM macro_documents
)
SELECT url, sha256(url) AS cache_key, document_id, feed, fetched_at,
       (SELECT count(*) FROM judged o WHERE o.url = j.url) AS n_fetches,
       (SELECT count(*) FROM judged o WHERE o.url = j.url AND NOT o.answered) AS n_empty
FROM judged j
WHERE answered
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, document_id DESC) = 1
