-- uses: access_rows
SELECT * FROM access_rows
