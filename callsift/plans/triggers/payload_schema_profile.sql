-- uses: decoded
WITH RECURSIVE nodes AS (
    SELECT invocation_id, ts, function_name, '$' AS json_path, payload AS item FROM decoded_once
    UNION ALL
    SELECT invocation_id, ts, function_name,
        json_path || '/'
            || coalesce(replace(replace(unnest(json_keys(item)), '~', '~0'), '/', '~1'), '*'),
        unnest(json_extract(item, '$.*') || json_extract(item, '$[*]'))
    FROM nodes
)
SELECT function_name, json_path,
    CASE json_type(item) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(DISTINCT invocation_id) AS invocations, count(*) AS occurrences,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM nodes GROUP BY ALL
