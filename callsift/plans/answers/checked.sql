-- Every recorded row with its token check, claims and cross-origin facts.
token_parts AS (
    SELECT *, @header('authorization') AS sent,
        CASE WHEN starts_with(sent, 'Bearer ') THEN substr(sent, 8) END AS token,
        string_split(token, '.') AS parts,
        @base64url(parts[2]) AS payload_bytes
    FROM requests
),
token_claims AS (
    SELECT *, @json(payload_text) AS payload
    FROM (SELECT *, @utf8(payload_bytes) AS payload_text FROM token_parts)
),
token_errors AS (
    SELECT *,
        CASE WHEN token IS NULL THEN 'Invalid Authorization header'
            WHEN len(parts) <> 3 THEN 'Invalid JWT format'
            WHEN payload_bytes IS NULL THEN 'Failed to decode token payload'
            WHEN payload IS NULL OR json_type(payload) NOT IN ('OBJECT', 'NULL')
                THEN 'Invalid token payload' END AS token_error,
        CASE WHEN token_error IS NULL THEN payload END AS claims,
        @header('origin') AS origin,
        @header('access-control-request-method') AS asked_method,
        @header('access-control-request-headers') AS asked_text
    FROM token_claims
),
checked AS (
    SELECT request_id, ts, stored_at, function_name, peer_ip, method, path, body, body_read_error,
        sent, token, parts, token_error, claims, origin,
        @text(claims->'sub') AS sub,
        @text(claims->'role') AS role,
        @integer(claims->'exp') AS exp,
        coalesce(octet_length(body), 0)::INT AS body_bytes,
        CASE WHEN method = 'OPTIONS' AND asked_method <> '' THEN 'preflight'
            WHEN origin <> '' THEN 'actual' ELSE 'none' END AS cors_kind,
        if(cors_kind = 'preflight', @lower(asked_method), @lower(method)) AS judged_method,
        [piece FOR piece IN regexp_split_to_array(@lower(asked_text), '[, ]')
            IF piece NOT IN ('', 'origin')] AS asked_headers
    FROM token_errors
)
