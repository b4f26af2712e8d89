-- uses: answered
-- What compact_stream_outputs returns, but for the number of files, which no table tells.
SELECT request_id, ts, outcome, status_code, content_type, response_body, count(*) AS copies,
    count(*) FILTER (stored_at < TIMESTAMP '2025-03-10') AS reader_copies
FROM answered
GROUP BY ALL
