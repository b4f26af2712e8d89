-- uses: by_own_rules
SELECT request_id, rule_id, route_id,
    nullif(regexp_extract(path, '^(?:' || path_regex || ')$', 1, 's'), '') AS route_param,
    requires_token, method_allowed
FROM by_own_rules
