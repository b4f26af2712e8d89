-- uses: decoded
SELECT invocation_id, ts, outcome, status_code, content_type, response_body FROM decoded
