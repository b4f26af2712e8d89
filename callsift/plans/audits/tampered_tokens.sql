-- uses: answered
SELECT sha256(parts[3]) AS signature_sha256, count(DISTINCT parts[2]) AS payloads,
    count(*) AS requests, first(request_id ORDER BY ts, request_id) AS first_request_id,
    first(sub ORDER BY ts, request_id) AS first_sub,
    count(*) FILTER (parts[2] <> original AND outcome = 'handled') AS altered_handled
FROM (
    SELECT *, first(parts[2]) OVER (PARTITION BY parts[3] ORDER BY ts, request_id) AS original
    FROM answered_once WHERE token_error IS NULL AND parts[3] <> ''
)
GROUP BY ALL HAVING payloads > 1
