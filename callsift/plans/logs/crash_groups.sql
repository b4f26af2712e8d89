-- uses: reports
SELECT *, (
    SELECT deployment_id FROM deployments AS d
    WHERE d.function_name = bugs.function_name AND deployed_at <= first_ts
    ORDER BY deployed_at DESC, deployment_id DESC LIMIT 1
) AS first_deployment_id
FROM (
    SELECT function_name, coalesce(site, 'unknown') AS site,
        regexp_replace(cause, '[0-9]+', '#', 'g') AS cause_pattern, count(*) AS crashes,
        count(DISTINCT instance_id) AS instances, min(ts) AS first_ts, max(ts) AS last_ts
    FROM reports GROUP BY ALL
) AS bugs
