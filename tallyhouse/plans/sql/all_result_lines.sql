-- uses: result_lines
SELECT * EXCLUDE (exprimes, colonnes) FROM result_lines
