-- uses: access_rows
SELECT *, sum(requests - server_errors) OVER week / sum(requests) OVER week AS availability_7d
FROM (
    SELECT function_name, ts::DATE AS day, count(*) AS requests,
        count(*) FILTER (status_code >= 500) AS server_errors,
        list_sort(list(duration_ns))[(count(*) * 50 + 99) // 100] AS p50_ns,
        list_sort(list(duration_ns))[(count(*) * 95 + 99) // 100] AS p95_ns,
        list_sort(list(duration_ns))[(count(*) * 99 + 99) // 100] AS p99_ns
    FROM served GROUP BY ALL
)
WINDOW week AS (PARTITION BY function_name ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
