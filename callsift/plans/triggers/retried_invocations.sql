WITH marked AS (
    SELECT *, row_number() OVER same AS place,
        coalesce(ts > lag(ts) OVER same + INTERVAL 120 SECOND, true) AS opens
    FROM (SELECT DISTINCT * FROM invocations
        WHERE body_read_error IS NULL AND octet_length(body) > 0)
    WINDOW same AS (PARTITION BY function_name, body ORDER BY ts, invocation_id)
)
SELECT arg_min(invocation_id, place) AS first_invocation_id,
    arg_max(invocation_id, place) AS last_invocation_id,
    function_name, count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY function_name, body ORDER BY place) AS run
    FROM marked
)
GROUP BY function_name, body, run HAVING attempts > 1
