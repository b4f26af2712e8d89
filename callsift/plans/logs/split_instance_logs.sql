-- uses: access_rows reports records
SELECT instance_id, line_no, l.ts, l.function_name,
    CASE WHEN status_code IS NOT NULL THEN 'access' WHEN level IS NOT NULL THEN 'record'
        WHEN head_no IS NOT NULL THEN 'crash' WHEN starts_with(line, 'Config:') THEN 'config'
        ELSE 'other' END AS kind,
    level, message[8:cut + 6] AS client_error, message[cut + 23:] AS error_detail
FROM lines_once AS l
LEFT JOIN access_rows USING (instance_id, line_no)
LEFT JOIN report_lines USING (instance_id, line_no)
LEFT JOIN (
    SELECT *, CASE WHEN starts_with(message, 'Error: ')
        THEN nullif(strpos(message[8:], ', ErrorMessage: '), 0) END AS cut
    FROM records
) USING (instance_id, line_no)
