-- uses: answered
SELECT request_id, route_id, CASE WHEN route_id = 'health' THEN path[9:] END AS route_param,
    requires_token, method_allowed
FROM routed
