-- uses: answered
SELECT request_id, ts, method, path, status_code, strlen(response_body)::INT AS response_bytes
FROM answered
