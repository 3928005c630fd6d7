-- uses: presidential_votes
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY annee, tour, ville, code ORDER BY nb_voix DESC) AS place
    FROM presidential_votes
), towns AS (
    SELECT annee, tour, candidat_id, nom, prenom, sum(nb_voix) AS n,
        count(*) FILTER (place = 1 AND nb_voix > 0) AS stations,
        rank() OVER (PARTITION BY annee, tour, ville ORDER BY sum(nb_voix) DESC) AS town_place
    FROM placed
    GROUP BY annee, tour, ville, candidat_id, nom, prenom
)
SELECT annee, tour, candidat_id, nom, prenom, sum(n)::BIGINT AS votes,
    sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY annee, tour), 0) AS share,
    (rank() OVER (PARTITION BY annee, tour ORDER BY sum(n) DESC))::INT AS rank,
    sum(stations)::BIGINT AS stations_won, count(*) FILTER (town_place = 1 AND n > 0) AS towns_won
FROM towns
GROUP BY annee, tour, candidat_id, nom, prenom
