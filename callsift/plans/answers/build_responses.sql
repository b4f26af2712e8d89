-- uses: decoded
SELECT invocation_id, status_code, content_type, response_body FROM decoded
