SELECT request_id, ts, function_name, method, path,
    list_sort(list_distinct([@lower(h.name) FOR h IN headers])) AS header_names,
    coalesce(octet_length(body), 0)::INT AS body_bytes, body_read_error
FROM requests
