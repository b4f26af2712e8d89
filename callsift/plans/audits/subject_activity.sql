-- uses: answered
SELECT sub, count(*) AS requests, count(*) FILTER (outcome = 'handled') AS handled,
    count(DISTINCT function_name) AS function_count, count(DISTINCT peer_ip) AS peers,
    min(ts) AS first_ts, max(ts) AS last_ts, last(role ORDER BY ts, request_id) AS last_role
FROM answered_once WHERE sub <> '' GROUP BY ALL
