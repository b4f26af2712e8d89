-- uses: lines_once
-- The lines that are JSON records.
records AS (
    SELECT instance_id, line_no, @text(doc->'level') AS level, @text(doc->'message') AS message
    FROM (SELECT *, @json(line) AS doc FROM lines_once)
    WHERE level IS NOT NULL AND message IS NOT NULL
)
