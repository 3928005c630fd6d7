SELECT line_id, col_no::INT AS col_no, cell.colonne,
    upper(if(
        annee = 2017, replace(replace(cell.colonne, 'nb_voix_', ''), '_', ' '), cell.colonne
    )) AS label
FROM (
    SELECT line_id, annee, unnest(colonnes) AS cell, generate_subscripts(colonnes, 1) AS col_no
    FROM presidential_lines
)
