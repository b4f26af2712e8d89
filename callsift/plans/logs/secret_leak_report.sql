-- uses: cleaned
SELECT function_name, secret, sum(printed)::BIGINT AS leaks,
    count(DISTINCT instance_id) AS instances, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, 'password' AS secret, passwords AS printed FROM cleaned
    UNION ALL
    SELECT *, 'token', tokens FROM cleaned
)
WHERE printed > 0 GROUP BY ALL
