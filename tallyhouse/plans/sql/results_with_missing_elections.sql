-- uses: municipal_facts
SELECT * FROM stored_results
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_results)
        + row_number() OVER (ORDER BY annee, num_tour, f.id),
    f.* EXCLUDE (id)
FROM municipal_facts f ANTI JOIN stored_results USING (annee, num_tour)
