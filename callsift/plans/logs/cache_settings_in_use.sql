-- uses: records
WITH starts AS (
    SELECT *, regexp_extract(line, '\{([^ {}]*) (\d+) ([^ {}]*) ([^ {}]*) (true|false)\}',
        ['host', 'port', 'name', 'password', 'enabled']) AS s
    FROM lines_once WHERE starts_with(line, 'Config:') AND s['port'] <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY instance_id)
)
SELECT function_name, s.host || ':' || s.port AS cache_address, s.name AS cache_user,
    s.password <> '' AS has_password, s.enabled = 'true' AS enabled, count(*) AS instances,
    count(*) FILTER (instance_id IN (
        SELECT instance_id FROM records WHERE starts_with(message, 'Error creating cache client')
    )) AS failed,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM starts GROUP BY ALL
