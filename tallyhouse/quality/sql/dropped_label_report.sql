-- uses: declared_cells
SELECT scrutin, annee, num_tour AS tour, colonne,
    if(selected, 'unresolved', 'not_selected') AS reason, count(DISTINCT fichier) AS n_files,
    count(*) AS n_cells, coalesce(sum(nb_voix), 0)::BIGINT AS votes
FROM declared_cells
WHERE candidat_id IS NULL
GROUP BY ALL
