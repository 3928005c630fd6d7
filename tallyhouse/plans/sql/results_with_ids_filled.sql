SELECT * FROM stored_results WHERE id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_results) + row_number() OVER (
        ORDER BY nom NULLS FIRST, prenom NULLS FIRST, nb_voix NULLS FIRST, num_tour NULLS FIRST,
            annee NULLS FIRST, candidat_id NULLS FIRST
    ),
    * EXCLUDE (id)
FROM stored_results WHERE id IS NULL
