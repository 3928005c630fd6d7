-- uses: current_presidential_lines
SELECT * EXCLUDE (circonscription) FROM current_presidential_lines
