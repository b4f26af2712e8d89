-- uses: cleaned
SELECT instance_id, line_no, clean_line, passwords, tokens FROM cleaned
