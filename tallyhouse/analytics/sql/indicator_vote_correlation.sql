-- uses: election_feature_table
WITH cases AS (
    SELECT annee, upper(share_column[7:]) AS bloc, measure, x, y
    FROM election_feature_table
    UNPIVOT (y FOR share_column IN (COLUMNS('^share_')))
    UNPIVOT INCLUDE NULLS (
        x FOR measure IN (taux_chomage, taux_criminalite, taux_pauvrete, revenu_median)
    )
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM cases
    WHERE x IS NOT NULL
    WINDOW by_x AS (PARTITION BY annee, bloc, measure ORDER BY x),
        by_y AS (PARTITION BY annee, bloc, measure ORDER BY y)
), correlated AS (
    SELECT annee, bloc, measure, corr(x, y) AS r, corr(x_rank, y_rank) AS rho
    FROM ranked GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT annee, bloc, measure, count(x) AS n_towns, if(abs(r) <= 1e-6, 0, r) AS pearson,
    if(abs(rho) <= 1e-6, 0, rho) AS spearman
FROM cases LEFT JOIN correlated USING (annee, bloc, measure)
GROUP BY ALL
