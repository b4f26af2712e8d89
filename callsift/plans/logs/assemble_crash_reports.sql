-- uses: reports
SELECT * FROM reports
