-- Every capture line with its verdict, and the valid ones as requests.
line_fields AS (
    SELECT line_id, doc,
        @integer(doc->'request_id') AS request_id,
        CASE WHEN regexp_full_match(@text(doc->'ts'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}')
                AND NOT starts_with(doc->>'ts', '0000')
            THEN try_strptime(doc->>'ts', '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
        @text(doc->'function_name') AS function_name,
        @text(doc->'peer_ip') AS peer_ip,
        @text(doc->'method') AS method,
        @text(doc->'path') AS path,
        json_extract(doc, '$.headers[*]') AS entries,
        @text(doc->'body') AS encoded,
        @text(doc->'body_read_error') AS body_read_error
    FROM (SELECT line_id, @json(line) AS doc FROM capture_lines)
),
line_faults AS (
    SELECT *,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN len([k FOR k IN ['request_id', 'ts', 'function_name', 'method', 'path']
                IF coalesce(json_type(doc, k), 'NULL') = 'NULL']) > 0 THEN 'missing_field'
            WHEN request_id IS NULL OR ts IS NULL
                OR len([k FOR k IN ['function_name', 'peer_ip', 'method', 'path', 'body',
                    'body_read_error'] IF json_type(doc, k) NOT IN ('VARCHAR', 'NULL')]) > 0
                OR json_type(doc, 'headers') NOT IN ('ARRAY', 'NULL')
                OR len([e FOR e IN entries IF json_type(e) <> 'OBJECT'
                    OR json_type(e, 'name') NOT IN ('VARCHAR', 'NULL')
                    OR json_type(e, 'value') NOT IN ('VARCHAR', 'NULL')]) > 0
                OR NOT regexp_full_match(encoded,
                    '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN 'bad_value' END AS fault
    FROM line_fields
),
valid_lines AS (
    SELECT line_id, request_id, ts, ts AS stored_at, function_name, peer_ip, method, path,
        [{'name': e->>'name', 'value': e->>'value'} FOR e IN entries] AS headers,
        try(from_base64(encoded)) AS body, body_read_error,
        if(line_id = max(line_id) OVER (PARTITION BY request_id), 'loaded', 'superseded') AS verdict
    FROM line_faults WHERE fault IS NULL
)
