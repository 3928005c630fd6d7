SELECT id, if(id IS NULL, 'null', 'duplicate') AS violation, count(*) AS n_rows,
    count(DISTINCT (nom, prenom, nb_voix, num_tour, annee, candidat_id)) AS n_variants
FROM stored_results
GROUP BY id
HAVING id IS NULL OR count(*) > 1
