-- uses: access_rows
WITH in_force AS (
    SELECT function_name, deployed_at, max(deployment_id) AS deployment_id
    FROM deployments GROUP BY ALL
)
SELECT * EXCLUDE (deployed_at),
    lag(deployment_id) OVER released AS previous_deployment_id,
    lag(error_rate) OVER released AS previous_error_rate,
    lag(p95_ns) OVER released AS previous_p95_ns
FROM (
    SELECT deployment_id, s.function_name, deployed_at, count(*) AS requests,
        count(*) FILTER (status_code >= 500) / count(*) AS error_rate,
        list_sort(list(duration_ns))[(count(*) * 95 + 99) // 100] AS p95_ns
    FROM served AS s
    ASOF JOIN in_force AS d ON s.function_name = d.function_name AND s.ts >= d.deployed_at
    GROUP BY ALL
)
WINDOW released AS (PARTITION BY function_name ORDER BY deployed_at)
