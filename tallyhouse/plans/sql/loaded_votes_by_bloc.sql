-- uses: vote_facts, candidate_blocs
SELECT 'resultats_' || scrutin || 's' AS table_name, annee, num_tour, bloc AS bord,
    count(*) AS n_facts, count(*) FILTER (f.nom IS NULL OR f.prenom IS NULL) AS n_unnamed,
    coalesce(sum(nb_voix), 0)::BIGINT AS votes
FROM vote_facts f JOIN candidate_blocs USING (candidat_id)
GROUP BY ALL
