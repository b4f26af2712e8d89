-- uses: url_replies
SELECT request_id, status_code, response_body, handler_error
FROM url_replies WHERE outcome IN ('handled', 'handler_error')
