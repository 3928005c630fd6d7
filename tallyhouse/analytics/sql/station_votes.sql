-- uses: current_cells, alias_table, candidate_blocs
SELECT scrutin, annee, tour, ville, code, candidat_id, nom, prenom, bloc,
    sum(nb_voix)::BIGINT AS nb_voix
FROM current_cells
JOIN alias_table a
    ON a.alias = if(starts_with(header, 'NB_VOIX_'), replace(header[9:], '_', ' '), header)
JOIN candidate_blocs USING (candidat_id)
GROUP BY ALL
