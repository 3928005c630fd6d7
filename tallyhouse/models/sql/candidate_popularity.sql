-- uses: station_votes, current_lines, candidate_dimension
WITH years AS (
    SELECT candidat_id AS id, sum(nb_voix) / sum(exprimes) AS share,
        pow(2, (annee - 2000) / 5) AS weight
    FROM station_votes JOIN current_lines USING (scrutin, annee, tour, ville, code)
    WHERE tour = 1 AND exprimes BETWEEN greatest(nb_voix, 1) AND 2147483647
    GROUP BY candidat_id, annee
)
SELECT * REPLACE (
    (SELECT sum(share * weight) / sum(weight) FROM years WHERE years.id = c.id) AS popularite
)
FROM candidate_dimension c
