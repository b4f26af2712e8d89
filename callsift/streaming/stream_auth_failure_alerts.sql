-- uses: answered
SELECT peer_ip, window_start, count(*) AS failures, count(DISTINCT function_name) AS function_count,
    count(DISTINCT auth_error) AS reasons
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM answered_once WHERE outcome = 'unauthorized' AND peer_ip IS NOT NULL
)
GROUP BY ALL HAVING failures >= 5
