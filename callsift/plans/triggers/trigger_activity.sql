-- uses: decoded
SELECT ts::DATE AS day, table_slug, phase, action, count(*) AS invocations,
    len(list_distinct(flatten(list(coalesce(object_ids, []))))) AS objects,
    count(DISTINCT user_id) AS user_count
FROM decoded_once GROUP BY ALL
