-- uses: presidential_votes
WITH stations AS (
    SELECT *, (sum(nb_voix) OVER (PARTITION BY annee, tour, ville, code))::BIGINT AS station_total
    FROM presidential_votes
)
SELECT annee, tour, candidat_id,
    (row_number() OVER (
        PARTITION BY annee, tour, candidat_id
        ORDER BY nb_voix / station_total DESC, nb_voix DESC, ville, code
    ))::INT AS rank,
    ville, code, nb_voix, station_total, nb_voix / station_total AS share
FROM stations
WHERE station_total >= 100
QUALIFY rank <= 20
