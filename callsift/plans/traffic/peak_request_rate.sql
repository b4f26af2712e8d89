SELECT peer_ip, count(*) AS requests, max(recent) AS peak_per_minute,
    first(ts ORDER BY recent DESC, ts) AS peak_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY peer_ip ORDER BY epoch_us(ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT DISTINCT request_id, ts, peer_ip FROM requests WHERE peer_ip IS NOT NULL)
)
GROUP BY peer_ip
