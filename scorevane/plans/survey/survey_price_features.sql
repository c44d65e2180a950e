-- The price row of each response.
-- uses: price_sheet_rows
WITH asking AS (
    SELECT row_id, year, month, code, coalesce(if(year = 2025, price_name_2025, NULL), price_name, state) AS name
    FROM survey LEFT JOIN territories USING (state)
), offers AS (
    SELECT row_id, row_no, cpi, food, nonfood, services,
           CASE WHEN a.code IS NOT NULL THEN 'code' WHEN strict_name = name THEN 'strict' ELSE 'loose' END AS way
    FROM asking a JOIN price_sheet_rows p ON year(p.month) = a.year AND month(p.month) = a.month
    WHERE if(a.code IS NOT NULL, a.code = p.code, name = strict_name OR name = loose_name)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY way DESC, row_no) = 1
)
SELECT row_id, coalesce(way, 'none') AS matched_by, cpi, food, nonfood, services
FROM survey LEFT JOIN offers USING (row_id)
