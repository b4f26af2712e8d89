-- uses: decoded
-- Every change with the object's values after it. A life begins at each CREATE and DELETE.
changes AS (
    SELECT *, row_number() OVER changed AS place,
        sum((action IN ('CREATE', 'DELETE'))::INT) OVER changed AS life
    FROM (
        SELECT *, unnest(list_distinct(object_ids)) AS object_id FROM decoded_once
        WHERE phase = 'AFTER' AND table_slug IS NOT NULL
            AND action IN ('CREATE', 'UPDATE', 'MULTIPLE_UPDATE', 'DELETE')
    )
    WINDOW changed AS (PARTITION BY table_slug, object_id ORDER BY ts, invocation_id)
),
applied_changes AS (
    SELECT table_slug, object_id, ts, place, action <> 'DELETE' AS alive,
        (last_value(CASE WHEN alive AND json_exists(payload, '$.data.fields.state')
            THEN [state] END IGNORE NULLS) OVER lived)[1] AS state,
        (last_value(CASE WHEN alive AND json_exists(payload, '$.data.fields.amount')
            THEN [amount] END IGNORE NULLS) OVER lived)[1] AS amount
    FROM changes
    WINDOW lived AS (PARTITION BY table_slug, object_id, life ORDER BY place)
)
