-- uses: station_turnout
WITH towns AS (
    SELECT annee, tour, ville, sum(inscrits) AS registered, sum(votants_urne) AS voters,
        (
            SELECT max(revenu_median) FROM median_incomes i
            WHERE i.ville = s.ville AND i.annee = s.annee - 1
        ) AS income
    FROM station_turnout s GROUP BY annee, tour, ville
), placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY annee, tour ORDER BY income) - 1)
        // count(*) OVER (PARTITION BY annee, tour) AS decile
    FROM towns WHERE income IS NOT NULL
)
SELECT annee, tour, decile::INT AS decile, count(*) AS n_towns, min(income) AS min_income,
    max(income) AS max_income, sum(registered)::BIGINT AS inscrits, sum(voters)::BIGINT AS votants,
    votants / inscrits AS turnout
FROM placed
GROUP BY annee, tour, decile
