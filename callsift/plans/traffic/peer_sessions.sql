-- uses: answered
WITH marked AS (
    SELECT *, row_number() OVER calls AS place,
        coalesce(ts > lag(ts) OVER calls + INTERVAL 30 MINUTE, true) AS opens
    FROM answered_once WHERE peer_ip IS NOT NULL
    WINDOW calls AS (PARTITION BY peer_ip ORDER BY ts, request_id)
)
SELECT peer_ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests,
    arg_min(path, place) AS entry_path,
    count(*) FILTER (outcome = 'unauthorized') AS unauthorized,
    count(*) FILTER (outcome = 'handled') AS handled, arg_max(outcome, place) AS last_outcome,
    coalesce(min(place) FILTER (outcome = 'unauthorized') < max(place) FILTER (outcome = 'handled'),
        false) AS recovered
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY peer_ip ORDER BY place) AS visit FROM marked)
GROUP BY peer_ip, visit
