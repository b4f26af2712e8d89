-- uses: decoded
WITH per_object AS (
    SELECT table_slug, action, ts, related_ids, unnest(object_ids) AS object_id,
        {'ts': ts, 'id': invocation_id} AS stamp
    FROM decoded_once WHERE phase = 'AFTER' AND table_slug IS NOT NULL
)
SELECT table_slug, object_id, related_id, min(ts) AS linked_at
FROM (SELECT *, unnest(related_ids) AS related_id FROM per_object) AS a
WHERE action = 'APPEND_MANY2MANY' AND NOT EXISTS (
    FROM per_object AS r
    WHERE r.table_slug = a.table_slug AND r.object_id = a.object_id AND r.stamp > a.stamp
        AND (r.action = 'DELETE'
            OR r.action = 'DELETE_MANY2MANY' AND list_contains(r.related_ids, a.related_id))
)
GROUP BY ALL
