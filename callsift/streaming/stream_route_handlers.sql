-- uses: by_own_rules by_own_policy
SELECT request_id, route_id, cors_kind <> 'none' AND denial IS NULL AS cors_allowed,
    if(failure IS NULL, outcome, 'handler_error') AS outcome,
    CASE WHEN failure IS NOT NULL THEN 500 WHEN way = 'handled hook' THEN 204
        WHEN way = 'unauthorized' THEN 401 WHEN way = 'not_found' THEN 404
        WHEN way = 'method_not_allowed' THEN 405 ELSE 200 END AS status_code,
    CASE WHEN way IN ('unauthorized', 'not_found') THEN 'text/plain; charset=utf-8'
        WHEN way = 'handled public' OR (debug AND failure IS NOT NULL) THEN 'text/plain'
        END AS content_type,
    failure AS handler_error, split_part(reply, chr(10), 1) AS first_line,
    length(reply) > length(first_line) + 1 AS has_trace
FROM (
    SELECT *, if(outcome = 'handled', 'handled ' || route_id, outcome) AS way,
        CASE WHEN way = 'handled item' AND method = 'DELETE' THEN 'user function error: denied:'
            || regexp_replace(sent, 'eyJ[A-Za-z0-9_.-]*', '***', 'g') END AS failure,
        CASE WHEN debug AND failure IS NOT NULL THEN failure || chr(10) || 'the stack'
            WHEN way = 'handled public' THEN path WHEN way = 'unauthorized' THEN token_error
            WHEN way = 'not_found' THEN '404 page not found' ELSE '' END AS reply
    FROM (
        SELECT *, coalesce((SELECT debug_build FROM deployments AS d
            WHERE d.function_name = r.function_name AND deployed_at <= r.ts
            ORDER BY deployed_at DESC, deployment_id DESC LIMIT 1), false) AS debug
        FROM by_own_rules AS r
    )
) JOIN (SELECT DISTINCT request_id, denial FROM by_own_policy) USING (request_id)
