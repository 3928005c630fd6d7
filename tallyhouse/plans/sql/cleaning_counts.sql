-- uses: clean_result_lines
SELECT fichier, count(*) AS rows_in,
    (SELECT count(*) FROM clean_result_lines c WHERE c.fichier = m.fichier) AS rows_out,
    count(*) - (SELECT count(*) FROM clean_result_lines c WHERE c.fichier = m.fichier) AS removed
FROM municipal_lines m
GROUP BY fichier
