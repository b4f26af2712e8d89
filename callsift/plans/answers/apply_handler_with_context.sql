-- uses: answered
SELECT request_id, debug, if(quota IS NULL, 500, 200) AS status_code,
    CASE WHEN quota IS NULL THEN 'user function error: unknown role' END AS handler_error,
    coalesce('{"quota":' || quota || '}', if(debug, handler_error, '')) AS first_line,
    debug AND quota IS NULL AS has_trace
FROM (
    SELECT request_id,
        CASE role WHEN 'member' THEN 10 WHEN 'editor' THEN 100 WHEN 'owner' THEN 1000 END AS quota,
        coalesce((SELECT debug_build FROM deployments AS d
            WHERE d.function_name = a.function_name AND deployed_at <= a.ts
            ORDER BY deployed_at DESC, deployment_id DESC LIMIT 1), false) AS debug
    FROM answered AS a WHERE outcome = 'handled'
)
