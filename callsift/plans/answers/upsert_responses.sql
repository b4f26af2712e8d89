-- uses: requests_after_merge answered
SELECT request_id, merge_action, a.ts, a.function_name, body_bytes, outcome, status_code
FROM answered AS a JOIN winning USING (request_id)
