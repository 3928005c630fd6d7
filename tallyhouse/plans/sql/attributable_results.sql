SELECT * FROM stored_results
WHERE candidat_id IS NOT NULL AND annee IS NOT NULL AND num_tour IS NOT NULL
