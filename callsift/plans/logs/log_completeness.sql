SELECT function_name, day, count(*) AS instances,
    count(*) FILTER (lost > 0) AS instances_with_losses,
    sum(lines)::BIGINT AS lines, sum(repeated)::BIGINT AS repeated,
    try_cast(sum(lost) AS BIGINT) AS lost
FROM (
    SELECT arg_min(function_name, line_no) AS function_name, arg_min(ts, line_no)::DATE AS day,
        count(DISTINCT line_no) AS lines, count(*) - lines AS repeated,
        sum(greatest(skipped, 0)) AS lost
    FROM (
        SELECT *, line_no - 1
            - greatest(lag(line_no) OVER (PARTITION BY instance_id ORDER BY line_no), 0) AS skipped
        FROM log_lines
    )
    GROUP BY instance_id
)
GROUP BY ALL
