-- uses: current_lines, distinct_cells, white_space
SELECT scrutin, annee, tour, ville, code, exprimes, nb_voix,
    upper(trim(colonne, (FROM white_space))) AS header
FROM current_lines JOIN distinct_cells USING (scrutin, line_id)
WHERE colonne IS NOT NULL AND isfinite(valeur) AND valeur BETWEEN 0 AND 2147483647
