-- uses: checked rule_matches
-- Every recorded row with its outcome under its own function's rules.
by_own_rules AS (
    SELECT checked.*, rule_id, route_id, path_regex,
        coalesce(requires_token, false) AS requires_token,
        rule_id IS NOT NULL AND coalesce(methods IS NULL OR list_contains(methods, method), false)
            AS method_allowed,
        CASE WHEN cors_kind = 'preflight' THEN 'preflight'
            WHEN method NOT IN ('CONNECT', 'DELETE', 'GET', 'HEAD', 'OPTIONS', 'PATCH', 'POST',
                'PUT', 'TRACE') THEN 'method_not_allowed'
            WHEN route_id = 'health' THEN 'health'
            WHEN requires_token AND token_error IS NOT NULL THEN 'unauthorized'
            WHEN has_handler IS NOT true THEN 'not_found'
            WHEN NOT method_allowed THEN 'method_not_allowed'
            ELSE 'handled' END AS outcome
    FROM checked LEFT JOIN (FROM rule_matches WHERE place = 1) USING (function_name, path)
)
