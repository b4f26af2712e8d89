-- uses: answered
SELECT ts::DATE AS day, function_name, auth_error, count(*) AS failures,
    count(DISTINCT peer_ip) AS peers,
    first(peer_ip ORDER BY by_peer DESC, peer_ip) FILTER (peer_ip IS NOT NULL) AS top_peer_ip,
    count(*) / any_value(that_day) AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY ts::DATE, function_name) AS that_day,
        count(*) OVER (PARTITION BY ts::DATE, function_name, auth_error, peer_ip) AS by_peer
    FROM answered_once
)
WHERE outcome = 'unauthorized' GROUP BY ALL
