SELECT 'taux_criminalite' AS measure, ville, annee, trimestre,
    if(isnan(taux_criminalite), NULL, taux_criminalite) AS value
FROM crime_rates
UNION ALL
SELECT 'taux_pauvrete', ville, annee, trimestre, if(isnan(taux_pauvrete), NULL, taux_pauvrete)
FROM poverty_rates
UNION ALL
SELECT 'revenu_median', ville, annee, trimestre, revenu_median FROM median_incomes
