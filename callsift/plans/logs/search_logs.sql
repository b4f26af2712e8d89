-- uses: cleaned
SELECT instance_id, line_no, ts, function_name,
    coalesce(contains(@lower(line), 'error'), false) AS is_hit, clean_line
FROM cleaned
QUALIFY bool_or(is_hit) OVER (
    PARTITION BY instance_id ORDER BY line_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
