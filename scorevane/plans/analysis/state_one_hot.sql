-- One indicator per region in the data.
WITH known AS (
    SELECT row_id, state, (SELECT list(DISTINCT state ORDER BY state) FROM feature_rows WHERE state IS NOT NULL) AS levels
    FROM feature_rows
)
SELECT row_id, 'state_' || state AS state_column, [if(level = state, 1, 0) FOR level IN levels] AS indicators
FROM known
