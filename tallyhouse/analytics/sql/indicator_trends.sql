-- uses: unemployment_rates
SELECT r.*, r.taux_chomage - earlier.taux_chomage AS year_change,
    (
        SELECT avg(o.taux_chomage) FROM unemployment_rates o
        WHERE o.ville = r.ville
            AND (r.annee - o.annee) * 4 + r.num_trimestre - o.num_trimestre BETWEEN 0 AND 3
    ) AS moving_mean,
    rank() OVER (PARTITION BY r.annee, r.num_trimestre ORDER BY r.taux_chomage DESC) AS rank
FROM unemployment_rates r
LEFT JOIN unemployment_rates earlier ON earlier.ville = r.ville AND earlier.annee = r.annee - 1
    AND earlier.num_trimestre = r.num_trimestre
