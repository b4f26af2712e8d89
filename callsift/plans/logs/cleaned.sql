-- uses: lines_once
-- Each line with its secrets masked.
without_password AS (
    SELECT *, coalesce(g.password <> '', false)::INT AS passwords,
        if(passwords = 1, g.front || '***' || g.back, line) AS halfway
    FROM (
        SELECT *, regexp_extract(line,
            '^(Config:.*?\{[^ {}]* \d+ [^ {}]* )([^ {}]*)( (?:true|false)\}.*)$',
            ['front', 'password', 'back'], 's') AS g
        FROM lines_once
    )
),
cleaned AS (
    SELECT *, regexp_replace(halfway, 'eyJ[A-Za-z0-9_.-]*', '***', 'g') AS clean_line,
        coalesce(len(regexp_extract_all(halfway, 'eyJ[A-Za-z0-9_.-]*')), 0)::INT AS tokens
    FROM without_password
)
