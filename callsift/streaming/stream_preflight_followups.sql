-- uses: answered
SELECT p.request_id AS preflight_id, p.cors_allowed,
    first(a.request_id ORDER BY a.ts, a.request_id) AS followup_id,
    min(epoch_us(a.ts) - epoch_us(p.ts)) AS wait_us
FROM (FROM answered_once WHERE cors_kind = 'preflight') AS p
LEFT JOIN (FROM answered_once WHERE cors_kind = 'actual') AS a
    ON a.function_name = p.function_name AND a.peer_ip = p.peer_ip AND a.path = p.path
    AND a.origin = p.origin AND a.judged_method = p.judged_method
    AND a.ts BETWEEN p.ts AND p.ts + INTERVAL 10 SECOND
GROUP BY ALL
