-- uses: current_presidential_lines
SELECT row_number() OVER (ORDER BY ville, code) AS id, ville, code
FROM current_presidential_lines
GROUP BY ville, code
