WITH RECURSIVE links AS (
    SELECT parent.function_name AS source_function, child.function_name AS target_function,
        count(DISTINCT child.invocation_id) AS direct_calls
    FROM invocations AS child JOIN invocations AS parent ON child.parent_id = parent.invocation_id
    GROUP BY ALL
),
chains AS (
    SELECT source_function, target_function, 1 AS hops FROM links
    UNION
    SELECT chains.source_function, links.target_function, hops + 1
    FROM chains JOIN links ON links.source_function = chains.target_function
    WHERE hops < (SELECT count(DISTINCT source_function) FROM links)
)
SELECT source_function, target_function, min(hops) AS hops,
    coalesce(any_value(direct_calls), 0) AS direct_calls
FROM chains LEFT JOIN links USING (source_function, target_function) GROUP BY ALL
