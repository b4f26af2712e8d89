-- Every recorded call with its decoded fields or its error, and its envelope.
call_payloads AS (
    SELECT *, CASE WHEN body_read_error IS NULL THEN @json(body_text) END AS payload
    FROM (SELECT *, @utf8(body) AS body_text FROM invocations)
),
decoded AS (
    SELECT invocation_id, ts, function_name, payload, body_text,
        CASE WHEN body_read_error IS NOT NULL THEN body_read_error
            WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty body'
            WHEN payload IS NULL THEN 'malformed JSON'
            WHEN json_type(payload) NOT IN ('OBJECT', 'NULL')
                THEN 'not a JSON object' END AS error_detail,
        CASE WHEN body_read_error IS NOT NULL THEN 'read_error'
            WHEN error_detail IS NOT NULL THEN 'decode_error' ELSE 'done' END AS outcome,
        CASE outcome WHEN 'read_error' THEN 'error when getting request'
            WHEN 'decode_error' THEN 'error when unmarshl request' END AS client_error,
        CASE outcome WHEN 'done' THEN 200 WHEN 'read_error' THEN 400 ELSE 500 END AS status_code,
        'application/json' AS content_type,
        if(outcome = 'done', '{"status":"done","data":null}', json_object('status', 'error', 'data',
            json_object('error', error_detail, 'message', client_error))::VARCHAR) AS envelope,
        array_to_string([if(starts_with(piece, '\u'), lower(piece), piece)
            FOR piece IN regexp_extract_all(envelope, '\\u....|\\.|[^\\]+')], '') AS response_body,
        @text(payload->'data'->'table_slug') AS table_slug,
        @text(payload->'data'->'phase') AS phase,
        @text(payload->'data'->'action') AS action,
        @text(payload->'data'->'user_id') AS user_id,
        @texts(payload->'data'->'object_ids') AS object_ids,
        @texts(payload->'data'->'related_ids') AS related_ids,
        @text(payload->'data'->'fields'->'state') AS state,
        @integer(payload->'data'->'fields'->'amount') AS amount
    FROM call_payloads
),
decoded_once AS (SELECT DISTINCT ON (invocation_id) * FROM decoded WHERE outcome = 'done')
