-- uses: answered
SELECT request_id, ts, outcome, status_code, content_type, response_body, route_id, auth_error
FROM answered
