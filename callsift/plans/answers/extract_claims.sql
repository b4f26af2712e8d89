-- uses: checked
SELECT request_id, sub, role, @text(claims->'profile'->'locale') AS locale, exp,
    @texts(claims->'scopes') AS scopes, len(json_keys(claims))::INT AS claim_count
FROM checked WHERE token_error IS NULL
