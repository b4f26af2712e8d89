WITH RECURSIVE calls AS (SELECT DISTINCT invocation_id, parent_id FROM invocations),
traced AS (
    SELECT invocation_id, invocation_id AS root_id, 0 AS depth FROM calls
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT invocation_id FROM calls)
    UNION ALL
    SELECT calls.invocation_id, root_id, depth + 1
    FROM traced JOIN calls ON calls.parent_id = traced.invocation_id
)
SELECT invocation_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS cascade_size
FROM calls LEFT JOIN traced USING (invocation_id)
