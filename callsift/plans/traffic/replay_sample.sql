-- uses: answered
SELECT request_id, function_name, outcome, method, path,
    count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM answered_once
WINDOW stratum AS (PARTITION BY function_name, outcome)
QUALIFY row_number() OVER (stratum ORDER BY sha256(request_id::VARCHAR)) <= 20
