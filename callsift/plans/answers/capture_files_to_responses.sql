-- uses: requests_from_lines answered
SELECT request_id, ts, outcome, status_code, content_type, response_body FROM answered
