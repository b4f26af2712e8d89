-- uses: lines_once
-- The well-formed access lines, and those among them that are no health probes.
access_parts AS (
    SELECT *, regexp_extract(trimmed,
        '^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d "([^ ]+) https?://[^ /]+(/[^ ]*) [^ ]+" from ([^ ]+):\d+'
        || ' - (\d{3}) (\d+)B in (?:(\d+)m)?(\d+)(?:\.(\d+))?(ns|µs|ms|s)$',
        ['method', 'rest', 'address', 'status', 'size', 'minutes', 'whole',
            'fraction', 'unit']) AS p
    FROM lines_once
),
access_rows AS (
    FROM (
        SELECT instance_id, line_no, ts, function_name, p.method,
            split_part(p.rest, '?', 1) AS path,
            translate(p.address, '[]', '') AS peer_ip, try_cast(p.status AS INT) AS status_code,
            try_cast(p.size AS BIGINT) AS response_bytes,
            try((('0' || p.minutes)::HUGEINT * 60000000000
                + (p.whole || rpad(p.fraction, 9, '0'))::HUGEINT // CASE p.unit
                    WHEN 'ns' THEN 1000000000 WHEN 'µs' THEN 1000000 WHEN 'ms' THEN 1000 ELSE 1 END
            )::BIGINT) AS duration_ns
        FROM access_parts
    )
    WHERE response_bytes IS NOT NULL AND duration_ns IS NOT NULL
),
served AS (FROM access_rows WHERE NOT starts_with(path, '/health/'))
