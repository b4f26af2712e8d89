-- uses: decoded
SELECT invocation_id, function_name, if(outcome = 'done', 'info', 'error') AS level,
    coalesce('Error: ' || client_error || ', ErrorMessage: ' || error_detail, 'Request:')
        AS message_head,
    message_head || if(outcome = 'done',
        ' ' || regexp_replace(body_text, '("(?:[^"\\]|\\.)*")|\s+', '\1', 'g'), '') AS message
FROM decoded
