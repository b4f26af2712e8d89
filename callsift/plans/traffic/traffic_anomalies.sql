WITH hours AS (
    SELECT function_name, day + to_hours(unnest(range(24))) AS hour_start
    FROM (
        SELECT function_name, unnest((SELECT list(DISTINCT ts::DATE) FROM requests)) AS day
        FROM requests GROUP BY function_name
    )
),
counted AS (
    SELECT h.function_name, hour_start, count(DISTINCT request_id) AS requests
    FROM hours AS h LEFT JOIN requests AS r
        ON r.function_name = h.function_name AND date_trunc('hour', ts) = hour_start
    GROUP BY ALL
),
centred AS (
    SELECT *, median(requests) OVER (PARTITION BY function_name, hour(hour_start)) AS usual
    FROM counted
)
SELECT *, (requests - usual) / greatest(1,
    median(abs(requests - usual)) OVER (PARTITION BY function_name, hour(hour_start))) AS score
FROM centred QUALIFY abs(score) >= 8
