-- uses: decoded
SELECT invocation_id, ts, outcome, status_code, content_type, response_body,
    count(*) FILTER (outcome = 'done') OVER (PARTITION BY invocation_id) AS log_records
FROM decoded
