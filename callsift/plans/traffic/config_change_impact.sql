-- uses: answered by_own_rules
SELECT function_name, outcome AS old_outcome, new_outcome, count(*) AS requests,
    count(DISTINCT peer_ip) AS peers, count(DISTINCT nullif(sub, '')) AS subjects,
    min(request_id) AS example_request_id
FROM answered_once
JOIN (SELECT DISTINCT request_id, outcome AS new_outcome FROM by_own_rules) USING (request_id)
GROUP BY ALL
