-- uses: answered
SELECT function_name, peer_ip,
    lag(ts) OVER (PARTITION BY function_name, peer_ip ORDER BY ts, request_id) AS gap_start,
    ts AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM answered_once WHERE outcome = 'health' AND peer_ip IS NOT NULL
QUALIFY gap_us > 30e6 AND gap_us <= 3600e6
