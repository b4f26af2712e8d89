-- uses: judged_lines
-- Lets the definitions that follow read the valid capture lines as their requests.
requests AS (FROM valid_lines)
