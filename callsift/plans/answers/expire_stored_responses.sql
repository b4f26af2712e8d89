-- uses: answered
SELECT ts::DATE AS day, function_name, outcome,
    count(*) FILTER (ts < '2025-03-10') AS expired, count(*) FILTER (ts >= '2025-03-10') AS kept,
    sum(strlen(response_body))::BIGINT AS response_bytes
FROM answered GROUP BY ALL
