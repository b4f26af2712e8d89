-- uses: judged_lines
SELECT line_id, verdict, request_id, ts, method, path,
    coalesce(len(headers), 0)::INT AS header_count,
    coalesce(octet_length(body), 0)::INT AS body_bytes
FROM valid_lines
UNION ALL BY NAME
SELECT line_id, fault AS verdict FROM line_faults WHERE fault IS NOT NULL
