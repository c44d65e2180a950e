-- The objects that the manifests name.
WITH split AS (
    SELECT object_key AS manifest_key, string_split(content, chr(10)) AS lines
    FROM store_objects WHERE starts_with(object_key, 'manifests/')
), lines AS (
    SELECT manifest_key, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no,
           regexp_replace(unnest(lines), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line
    FROM split
), wanted AS (
    SELECT manifest_key, line_no, 'runs/' || ltrim(line, '/') AS object_key FROM lines WHERE line[1] NOT IN ('', '#')
)
SELECT manifest_key, line_no, object_key, string_split(object_key, '/')[-1] AS file_name,
       size_bytes IS NOT NULL AS found, size_bytes, modified_at, content
FROM wanted LEFT JOIN store_objects USING (object_key)
