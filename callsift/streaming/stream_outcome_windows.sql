-- uses: answered
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, function_name, outcome,
    count(*) AS requests, sum(body_bytes)::BIGINT AS body_bytes
FROM answered_once WHERE stored_at <= ts + INTERVAL 1 HOUR GROUP BY ALL
