-- uses: answered
SELECT sha256(token) AS token_sha256, count(*) AS requests, count(DISTINCT peer_ip) AS peers,
    count(*) FILTER (switched) AS switches, min(ts) FILTER (switched) AS first_switch_ts
FROM (
    SELECT *, lag(peer_ip) OVER uses <> peer_ip
        AND ts <= lag(ts) OVER uses + INTERVAL 1 HOUR AS switched
    FROM answered_once WHERE token_error IS NULL AND peer_ip IS NOT NULL
    WINDOW uses AS (PARTITION BY token ORDER BY ts, request_id)
)
GROUP BY ALL HAVING switches > 0
