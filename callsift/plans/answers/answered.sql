-- uses: checked
-- Every recorded row with its response under the default routes and policy.
routed AS (
    SELECT *,
        CASE WHEN starts_with(path, '/health/') AND NOT contains(path[9:], '/')
                AND (starts_with(path[9:], 'readiness') OR ends_with(path[9:], 'liveness'))
                THEN 'health'
            WHEN path = '/v1/template/url' THEN 'template_url'
            WHEN path = '/v1/template' OR starts_with(path, '/v1/template/')
                THEN 'template_other' END AS route_id,
        coalesce(route_id <> 'health', false) AS requires_token,
        route_id IS NOT NULL AND (route_id <> 'template_url' OR method = 'POST') AS method_allowed,
        origin <> '' AND judged_method IN ('get', 'post', 'put', 'delete', 'options')
            AND (cors_kind <> 'preflight'
                OR list_has_all(['x-api-key', 'content-type', 'authorization'], asked_headers))
            AS cors_allowed
    FROM checked
),
decided AS (
    SELECT *,
        CASE WHEN cors_kind = 'preflight' THEN 'preflight'
            WHEN method NOT IN ('CONNECT', 'DELETE', 'GET', 'HEAD', 'OPTIONS', 'PATCH', 'POST',
                'PUT', 'TRACE') THEN 'method_not_allowed'
            WHEN route_id = 'health' THEN 'health'
            WHEN requires_token AND token_error IS NOT NULL THEN 'unauthorized'
            WHEN route_id IS NULL OR route_id = 'template_other' THEN 'not_found'
            WHEN NOT method_allowed THEN 'method_not_allowed'
            ELSE 'handled' END AS outcome
    FROM routed
),
answered AS (
    SELECT *,
        CASE outcome WHEN 'unauthorized' THEN 401 WHEN 'not_found' THEN 404
            WHEN 'method_not_allowed' THEN 405 ELSE 200 END AS status_code,
        CASE WHEN status_code = 401 THEN token_error END AS auth_error,
        CASE status_code WHEN 401 THEN token_error || chr(10)
            WHEN 404 THEN '404 page not found' || chr(10) ELSE '' END AS response_body,
        CASE WHEN status_code IN (401, 404) THEN 'text/plain; charset=utf-8' END AS content_type
    FROM decided
),
answered_once AS (SELECT DISTINCT ON (request_id) * FROM answered)
