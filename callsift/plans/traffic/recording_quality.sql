SELECT source_table, function_name, ts::DATE AS day, count(*) AS delivered,
    count(DISTINCT id) AS calls,
    count(DISTINCT id) FILTER (stored_at > ts + INTERVAL 60 SECOND) AS late,
    max(epoch_us(stored_at) - epoch_us(ts)) AS max_lag_us,
    count(DISTINCT id) FILTER (body_read_error IS NOT NULL) AS read_errors,
    max(coalesce(octet_length(body), 0))::INT AS max_body_bytes
FROM (
    SELECT 'requests' AS source_table, request_id AS id, * FROM requests
    UNION ALL BY NAME
    SELECT 'invocations' AS source_table, invocation_id AS id, * FROM invocations
)
GROUP BY ALL
