-- uses: aligned_indicators
SELECT row_number() OVER (
        ORDER BY annee, num_trimestre, ville, taux_chomage NULLS FIRST, revenu_median NULLS FIRST,
            taux_pauvrete NULLS FIRST, taux_criminalite NULLS FIRST
    ) AS id,
    ville, num_trimestre, annee, taux_chomage, revenu_median::DOUBLE AS revenu_median,
    taux_pauvrete, taux_criminalite
FROM aligned_indicators
