-- uses: checked
-- Every recorded row with its denial under its own function's cross-origin policy.
policy_lists AS (
    SELECT checked.*,
        [@lower(e) FOR e IN coalesce(allowed_origins, ['*']) IF e IS NOT NULL] AS origins,
        [@lower(e) FOR e IN coalesce(allowed_methods, ['GET', 'POST', 'PUT', 'DELETE'])
            IF e IS NOT NULL] || ['options'] AS methods,
        [@lower(e) FOR e IN coalesce(allowed_headers,
            ['X-API-KEY', 'Content-Type', 'Authorization'])
            IF e IS NOT NULL] AS names
    FROM checked LEFT JOIN cors_policies USING (function_name)
),
by_own_policy AS (
    SELECT *,
        CASE WHEN cors_kind = 'none' THEN NULL
            WHEN origin = '' OR len([e FOR e IN origins IF regexp_full_match(
                @lower(origin), regexp_replace(regexp_escape(e), '\\\*', '.*'), 's')]) = 0
                THEN 'origin'
            WHEN NOT list_contains(methods, judged_method) THEN 'method'
            WHEN cors_kind = 'preflight' AND NOT list_contains(names, '*')
                AND NOT list_has_all(names, asked_headers) THEN 'headers' END AS denial
    FROM policy_lists
)
