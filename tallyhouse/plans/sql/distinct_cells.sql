-- uses: result_lines
SELECT scrutin, line_id, fichier, col_no::INT AS col_no, cell.colonne, cell.valeur,
    try_cast(round(cell.valeur) AS INT) AS nb_voix
FROM (
    SELECT scrutin, line_id, fichier, unnest(colonnes) AS cell,
        generate_subscripts(colonnes, 1) AS col_no
    FROM (SELECT DISTINCT ON (scrutin, line_id) * FROM result_lines)
)
