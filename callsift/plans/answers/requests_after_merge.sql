-- uses: judged_lines
-- Lets the definitions that follow read each request's winning recording.
winning AS (
    SELECT *, CASE WHEN count(*) OVER same > 1 THEN 'replaced'
        WHEN line_id IS NULL THEN 'kept' ELSE 'inserted' END AS merge_action
    FROM (SELECT DISTINCT * FROM requests
        UNION ALL BY NAME FROM valid_lines WHERE verdict = 'loaded')
    WINDOW same AS (PARTITION BY request_id)
    QUALIFY line_id IS NOT NULL OR count(*) OVER same = 1
),
requests AS (FROM winning)
