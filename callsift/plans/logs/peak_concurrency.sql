-- uses: access_rows
WITH edges AS (
    SELECT function_name, epoch_us(ts) AS instant, -1 AS step FROM access_rows
    UNION ALL
    SELECT function_name,
        epoch_us(ts) - greatest(1, (duration_ns::HUGEINT + 999) // 1000)::BIGINT, 1
    FROM access_rows
),
levels AS (
    SELECT function_name, instant, count(*) FILTER (step = 1) AS started,
        sum(sum(step)) OVER timeline AS in_flight, lead(instant) OVER timeline - instant AS lasts
    FROM edges GROUP BY function_name, instant
    WINDOW timeline AS (PARTITION BY function_name ORDER BY instant)
)
SELECT function_name, sum(started)::BIGINT AS requests, max(in_flight)::BIGINT AS peak_in_flight,
    make_timestamp(first(instant ORDER BY in_flight DESC, instant)) AS peak_ts,
    sum(lasts) FILTER (in_flight > 0)::BIGINT AS busy_us
FROM levels GROUP BY function_name
