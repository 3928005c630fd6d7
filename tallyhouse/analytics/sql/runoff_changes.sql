-- uses: station_votes
WITH stations AS (
    SELECT scrutin, annee, ville, code,
        first(candidat_id ORDER BY nb_voix DESC, candidat_id) FILTER (tour = 1) AS first_leader,
        first(candidat_id ORDER BY nb_voix DESC, candidat_id) FILTER (tour = 2) AS second_leader
    FROM station_votes GROUP BY ALL
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY scrutin, annee, ville) AS n_stations
    FROM stations WHERE first_leader IS NOT NULL AND second_leader IS NOT NULL
)
SELECT scrutin, annee, ville, candidat_id, n_stations,
    sum(if(tour = 1, nb_voix, 0))::BIGINT AS votes_first,
    sum(if(tour = 2, nb_voix, 0))::BIGINT AS votes_second, votes_second - votes_first AS gain,
    count(*) FILTER (tour = 2 AND second_leader = candidat_id AND first_leader <> candidat_id)
        AS stations_taken
FROM station_votes JOIN kept USING (scrutin, annee, ville, code)
GROUP BY scrutin, annee, ville, candidat_id, n_stations
HAVING bool_or(tour = 2)
