-- uses: answered
WITH marked AS (
    SELECT *, coalesce(
        ts > lag(ts) OVER (PARTITION BY sub ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM answered_once WHERE sub <> ''
)
SELECT sub, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests,
    count(*) FILTER (outcome = 'handled') AS handled
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY sub ORDER BY ts) AS visit FROM marked)
GROUP BY sub, visit
