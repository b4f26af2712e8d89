-- uses: answered
SELECT claim,
    CASE json_type(item) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(*) AS requests, count(DISTINCT token) AS tokens, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT token, ts, unnest(json_keys(claims)) AS claim,
        unnest(json_extract(claims, '$.*')) AS item
    FROM answered_once
)
GROUP BY ALL
