-- uses: station_votes
WITH blocs AS (
    SELECT scrutin, annee, tour, ville, bloc, sum(nb_voix)::BIGINT AS votes,
        count(DISTINCT candidat_id)::INT AS n_candidates
    FROM station_votes GROUP BY ALL
), towns AS (
    SELECT scrutin, annee, tour, ville, sum(votes) AS total,
        first(bloc ORDER BY votes DESC, bloc) FILTER (bloc IS NOT NULL AND votes > 0) AS ahead
    FROM blocs GROUP BY ALL
)
SELECT blocs.*, votes / nullif(total, 0) AS share, coalesce(bloc = ahead, false) AS is_leading
FROM blocs JOIN towns USING (scrutin, annee, tour, ville)
