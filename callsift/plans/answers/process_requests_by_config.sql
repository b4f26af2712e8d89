-- uses: by_own_rules by_own_policy
SELECT request_id, function_name, route_id, cors_kind <> 'none' AND denial IS NULL AS cors_allowed,
    outcome,
    CASE outcome WHEN 'unauthorized' THEN 401 WHEN 'not_found' THEN 404
        WHEN 'method_not_allowed' THEN 405 ELSE 200 END AS status_code,
    CASE WHEN outcome = 'unauthorized' THEN token_error END AS auth_error
FROM by_own_rules JOIN (SELECT DISTINCT request_id, denial FROM by_own_policy) USING (request_id)
