-- uses: white_space
SELECT annee,
    replace(upper(trim(cell.colonne, (FROM white_space))), '_', ' ') AS label
FROM (SELECT annee, unnest(colonnes) AS cell FROM municipal_lines)
WHERE cell.colonne IS NOT NULL
