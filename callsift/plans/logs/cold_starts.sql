-- uses: access_rows
SELECT function_name, ts::DATE AS day, count(*) AS starts, count(wait) AS answered,
    list_sort(list(wait), 'ASC', 'NULLS LAST')[(count(wait) + 1) // 2] AS median_wait_us,
    max(wait) AS max_wait_us, sum(life)::BIGINT AS life_us
FROM (
    SELECT function_name, ts,
        (SELECT epoch_us(arg_min(a.ts, a.line_no)) FROM access_rows AS a
            WHERE a.instance_id = s.instance_id) - epoch_us(ts) AS wait,
        (SELECT epoch_us(max(l.ts)) FROM lines_once AS l
            WHERE l.instance_id = s.instance_id) - epoch_us(ts) AS life
    FROM lines_once AS s WHERE line_no = 1
)
GROUP BY ALL
