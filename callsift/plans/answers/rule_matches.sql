-- Every rule that matches a requested path; the winner has place 1.
rule_matches AS (
    SELECT *,
        row_number() OVER (PARTITION BY function_name, path ORDER BY priority, rule_id) AS place
    FROM (SELECT DISTINCT function_name, path FROM requests)
    JOIN route_rules USING (function_name)
    WHERE try(regexp_full_match(path, path_regex, 's'))
)
