-- uses: answered
WITH raw AS (SELECT *, @base64url(parts[1]) AS bytes FROM answered_once WHERE outcome = 'handled'),
heads AS (SELECT *, @json(head_text) AS head FROM (SELECT *, @utf8(bytes) AS head_text FROM raw))
SELECT request_id, function_name, peer_ip, sub,
    CASE WHEN json_type(head) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_header'
        WHEN alg IS NULL THEN 'no_algorithm'
        WHEN @lower(alg) = 'none' THEN 'algorithm_none'
        WHEN parts[3] = '' THEN 'empty_signature' END AS flaw
FROM (SELECT *, @text(head->'alg') AS alg FROM heads)
WHERE flaw IS NOT NULL
