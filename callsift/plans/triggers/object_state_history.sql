-- uses: applied_changes
WITH turns AS (
    FROM applied_changes
    WINDOW changed AS (PARTITION BY table_slug, object_id ORDER BY place)
    QUALIFY NOT alive OR NOT lag(alive, 1, false) OVER changed
        OR state IS DISTINCT FROM lag(state) OVER changed
)
SELECT table_slug, object_id, sum(alive::INT) OVER turned::BIGINT AS version_no, state,
    ts AS valid_from, lead(ts) OVER turned AS valid_to
FROM turns
WINDOW turned AS (PARTITION BY table_slug, object_id ORDER BY place)
QUALIFY alive
