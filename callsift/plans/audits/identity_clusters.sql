-- uses: checked
WITH RECURSIVE links AS (SELECT DISTINCT sub, peer_ip FROM checked
    WHERE sub <> '' AND peer_ip IS NOT NULL),
hubs AS (SELECT sub, min(sub) OVER (PARTITION BY peer_ip) AS hub FROM links),
steps AS (SELECT sub AS here, hub AS there FROM hubs UNION SELECT hub, sub FROM hubs),
reached(origin, sub) AS (
    SELECT here, here FROM steps GROUP BY here HAVING min(there) >= here
    UNION
    SELECT origin, there FROM reached JOIN steps ON here = sub WHERE there > origin
),
named AS (SELECT sub, min(origin) AS cluster_id FROM reached GROUP BY sub)
SELECT sub, cluster_id, subjects, peers
FROM named JOIN (
    SELECT cluster_id, count(DISTINCT sub) AS subjects, count(DISTINCT peer_ip) AS peers
    FROM named JOIN links USING (sub) GROUP BY cluster_id
) USING (cluster_id)
