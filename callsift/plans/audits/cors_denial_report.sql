-- uses: by_own_rules by_own_policy
SELECT function_name, @lower(origin) AS origin, denial,
    count(*) FILTER (cors_kind = 'preflight') AS preflights,
    count(*) FILTER (cors_kind = 'actual') AS actuals,
    count(*) FILTER (outcome = 'handled') AS handled_anyway,
    count(DISTINCT peer_ip) AS peers, max(ts) AS last_ts
FROM (SELECT DISTINCT ON (request_id) * FROM by_own_policy WHERE denial IS NOT NULL)
JOIN (SELECT DISTINCT request_id, outcome FROM by_own_rules) USING (request_id)
GROUP BY ALL
