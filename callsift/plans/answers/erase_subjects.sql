-- uses: checked decoded
SELECT source_table, call_id, ts, count(*) AS copies
FROM (
    SELECT unnest(['requests', 'responses']) AS source_table, request_id AS call_id, ts
    FROM checked WHERE sub IS DISTINCT FROM 'svc-nightly'
    UNION ALL
    SELECT 'invocations', invocation_id, ts
    FROM decoded
    WHERE user_id IS DISTINCT FROM 'svc-nightly'
        AND contains(body_text, '"svc-nightly"') IS NOT true
)
GROUP BY ALL
