SELECT request_id, header_name, list(shown ORDER BY place) AS header_values,
    first(shown ORDER BY place) AS first_value
FROM (
    SELECT request_id, place, @lower(entry.name) AS header_name,
        CASE WHEN coalesce(entry.value, '') = '' THEN ''
            WHEN header_name IN ('authorization', 'cookie', 'x-api-key') THEN '***'
            ELSE entry.value END AS shown
    FROM (
        SELECT request_id, unnest(headers) AS entry, generate_subscripts(headers, 1) AS place
        FROM (SELECT DISTINCT request_id, headers FROM requests)
    )
    WHERE entry.name IS NOT NULL
)
GROUP BY ALL
