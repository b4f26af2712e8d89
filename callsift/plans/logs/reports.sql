-- uses: lines_once
-- The lines that belong to a crash report, and the reports.
causes AS (
    SELECT *, nullif(regexp_extract(trimmed,
        '^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\.\d{6} user function error: (.+)$', 1, 's'), '') AS cause
    FROM lines_once
),
report_lines AS (
    WITH RECURSIVE followed AS (
        SELECT instance_id, line_no AS head_no, line_no, trimmed FROM causes WHERE cause IS NOT NULL
        UNION ALL
        SELECT c.instance_id, head_no, c.line_no, c.trimmed
        FROM followed AS f
        JOIN causes AS c ON c.instance_id = f.instance_id AND c.line_no = f.line_no + 1
        WHERE c.trimmed <> '' AND c.cause IS NULL
    )
    FROM followed
),
reports AS (
    SELECT instance_id, line_no, ts, function_name, cause, line_count, site,
        EXISTS (FROM lines_once AS l WHERE l.instance_id = causes.instance_id
            AND l.line_no = causes.line_no + line_count AND l.trimmed = '') AS complete
    FROM causes JOIN (
        SELECT instance_id, head_no AS line_no, count(*) AS line_count,
            arg_min(split_part(trimmed[2:], ' ', 1), report_lines.line_no)
                FILTER (starts_with(trimmed, chr(9) || '/app/handlers/')) AS site
        FROM report_lines GROUP BY instance_id, head_no
    ) USING (instance_id, line_no)
)
