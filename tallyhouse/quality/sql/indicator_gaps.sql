-- uses: known_values
WITH needed AS (
    SELECT DISTINCT libze2020 AS ville, measure, q, q // 4 AS annee, q - q // 4 * 4 + 1 AS trimestre
    FROM unemployment_wide, range(2003 * 4, 2026 * 4) quarters(q),
        unnest(['taux_criminalite', 'taux_pauvrete', 'revenu_median']) measures(measure)
    WHERE libze2020 IS NOT NULL
), uncovered AS (
    SELECT *, q - row_number() OVER (PARTITION BY ville, measure ORDER BY q) AS run
    FROM needed ANTI JOIN known_values USING (ville, measure, annee, trimestre)
)
SELECT ville, measure, min(annee)::INT AS from_annee, arg_min(trimestre, q)::INT AS from_trimestre,
    max(annee)::INT AS to_annee, arg_max(trimestre, q)::INT AS to_trimestre,
    count(*)::INT AS n_quarters
FROM uncovered
GROUP BY ville, measure, run
