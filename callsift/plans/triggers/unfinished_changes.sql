-- uses: decoded
WITH mentions AS (
    SELECT invocation_id, unnest(list_distinct(object_ids)) AS object_id,
        ts, table_slug, action, phase
    FROM decoded_once WHERE table_slug IS NOT NULL AND action IS NOT NULL
)
SELECT * EXCLUDE (phase) FROM mentions AS b
WHERE phase = 'BEFORE' AND NOT EXISTS (
    FROM mentions AS a
    WHERE a.phase = 'AFTER' AND a.table_slug = b.table_slug AND a.action = b.action
        AND a.object_id = b.object_id AND a.ts BETWEEN b.ts AND b.ts + INTERVAL 5 SECOND
)
