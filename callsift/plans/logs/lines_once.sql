-- Each log line once, also without its trailing spaces and carriage returns.
lines_once AS (SELECT DISTINCT *, rtrim(line, ' ' || chr(13)) AS trimmed FROM log_lines)
