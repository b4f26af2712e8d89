-- uses: decoded
SELECT invocation_id, ts, if(way IN ('handler_error', 'refused'), way, outcome) AS outcome,
    CASE way WHEN 'handler_error' THEN 500 WHEN 'refused' THEN 400 ELSE status_code END
        AS status_code,
    if(way = 'handler_error', NULL, content_type) AS content_type,
    CASE way WHEN 'handler_error' THEN ''
        WHEN 'refused' THEN
            '{"status":"error","data":{"error":"' || amount || '","message":"invalid amount"}}'
        WHEN 'changed' THEN '{"status":"done","data":{"objects":' || objects || '}}'
        ELSE response_body END AS response_body,
    CASE WHEN way = 'changed' THEN 'info' WHEN way IS NOT NULL THEN 'error' END AS log_level,
    CASE way WHEN 'handler_error' THEN 'user function error: missing table'
        WHEN 'refused' THEN 'Error: invalid amount, ErrorMessage: ' || amount
        WHEN 'changed' THEN 'Changed: ' || objects END AS log_message
FROM (
    SELECT *, coalesce(list_unique(object_ids), 0) AS objects,
        CASE WHEN outcome <> 'done' THEN NULL WHEN table_slug IS NULL THEN 'handler_error'
            WHEN phase = 'BEFORE' AND amount < 0 THEN 'refused'
            WHEN phase = 'AFTER' THEN 'changed' END AS way
    FROM decoded
)
