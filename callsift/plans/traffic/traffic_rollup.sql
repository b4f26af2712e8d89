-- uses: answered
SELECT (4 - bit_count(grouping(function_name, day, route_id, outcome)))::INT AS depth,
    function_name, day, route_id, outcome, count(*) AS requests,
    count(*) FILTER (status_code >= 400) AS rejected, count(DISTINCT peer_ip) AS peers,
    sum(body_bytes)::BIGINT AS body_bytes
FROM (SELECT * REPLACE (coalesce(route_id, 'none') AS route_id), ts::DATE AS day FROM answered_once)
GROUP BY ROLLUP (function_name, day, route_id, outcome) HAVING count(*) > 0
