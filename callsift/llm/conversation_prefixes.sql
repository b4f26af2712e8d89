-- uses: numbered_turns
WITH lists AS (
    SELECT conv_id, list([said_by, said] ORDER BY depth) AS turns FROM numbered_turns GROUP BY ALL
), members AS (
    SELECT conv_id, len(turns) AS length, depth, turns[:depth] AS prefix
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM lists)
), nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        string_agg(conv_id, ',' ORDER BY conv_id) FILTER (length = depth) AS ends
    FROM members
    GROUP BY prefix, depth
), described AS (
    SELECT nodes.*, coalesce(n_children, 0) AS n_children,
        coalesce(len(regexp_extract_all(prefix[-1][2], '[^\x20\x09-\x0D]+')), 0) AS n_words
    FROM nodes LEFT JOIN (
        SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children
        FROM nodes WHERE depth > 0 GROUP BY 1
    ) USING (prefix)
), totals AS (
    SELECT prefix[:above] AS prefix, count_if(n_children = 0)::BIGINT AS n_leaves,
        sum((n_convs - 1) * n_words)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM described)
    GROUP BY 1
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, n_children, n_leaves,
    saved_tokens, sha256(coalesce(own.ends, '')) AS ends_sha256
FROM described own JOIN totals USING (prefix)
    LEFT JOIN nodes parent ON parent.prefix = own.prefix[:own.depth - 1]
        AND parent.depth = own.depth - 1
