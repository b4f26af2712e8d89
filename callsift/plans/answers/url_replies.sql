-- uses: answered
-- Every recorded row with the response when the url-measuring handler stands behind the router.
handler_input AS (
    SELECT *, CASE WHEN body_read_error IS NULL THEN @json(body_text) END AS document
    FROM (SELECT *, @utf8(body) AS body_text FROM answered)
),
handler_cases AS (
    SELECT *, @text(document->'data'->'url') AS url,
        CASE WHEN outcome <> 'handled' THEN 'skipped'
            WHEN document IS NULL OR json_type(document) NOT IN ('OBJECT', 'NULL') THEN 'bad'
            WHEN url IS NULL THEN 'raised' WHEN url = '' THEN 'inexpressible'
            ELSE 'measured' END AS way
    FROM handler_input
),
url_replies AS (
    SELECT request_id, ts,
        if(way = 'raised', 'handler_error', outcome) AS outcome,
        CASE way WHEN 'skipped' THEN status_code WHEN 'bad' THEN 400 WHEN 'measured' THEN 200
            ELSE 500 END AS status_code,
        CASE way WHEN 'skipped' THEN content_type WHEN 'raised' THEN NULL
            ELSE 'application/json' END AS content_type,
        CASE way WHEN 'skipped' THEN response_body WHEN 'raised' THEN ''
            WHEN 'bad' THEN '{"error":"bad body"}'
            WHEN 'inexpressible' THEN '{"error":"Error marshalling response"}'
            ELSE '{"length":' || length(url) || '}' END AS response_body,
        CASE way WHEN 'raised' THEN 'user function error: missing url' END AS handler_error
    FROM handler_cases
)
