-- uses: decoded
SELECT invocation_id, client_error, error_detail, table_slug, phase, action, user_id, object_ids,
    amount
FROM decoded
