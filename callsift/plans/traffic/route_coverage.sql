-- uses: rule_matches
SELECT rule_id, function_name, route_id, count(place) AS matched,
    count(*) FILTER (place = 1) AS won, max(ts) FILTER (place = 1) AS last_won_ts,
    CASE WHEN won > 0 THEN 'used' WHEN matched > 0 THEN 'shadowed' ELSE 'unused' END AS verdict
FROM route_rules LEFT JOIN (
    SELECT DISTINCT request_id, ts, rule_id, place
    FROM requests JOIN rule_matches USING (function_name, path)
) USING (rule_id)
GROUP BY rule_id, function_name, route_id
