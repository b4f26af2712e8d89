-- uses: answered
SELECT function_name,
    row_number() OVER (PARTITION BY function_name ORDER BY count(*) DESC, path_shape)::INT AS place,
    path_shape, count(*) AS requests, count(DISTINCT peer_ip) AS peers
FROM (
    SELECT *, array_to_string(
        [if(regexp_full_match(s, '[0-9]+'), ':id', s) FOR s IN string_split(path, '/')], '/'
    ) AS path_shape
    FROM answered_once WHERE outcome = 'not_found'
)
GROUP BY function_name, path_shape QUALIFY place <= 10
