-- uses: access_rows reports records
SELECT c.function_name, date_trunc('hour', c.ts) AS hour_start, count(*) AS line_count,
    count(status_code) AS requests, count(*) FILTER (status_code >= 500) AS server_errors,
    count(*) FILTER (level = 'error') AS error_records, count(cause) AS crashes
FROM causes AS c
LEFT JOIN access_rows USING (instance_id, line_no)
LEFT JOIN records USING (instance_id, line_no)
GROUP BY ALL
