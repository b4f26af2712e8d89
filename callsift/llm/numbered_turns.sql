numbered_turns AS (
    SELECT conv_id, coalesce(role, '') AS said_by, coalesce(text, '') AS said,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, said_by, said) AS depth
    FROM conversations
    WHERE conv_id IS NOT NULL
)
