-- uses: presidential_votes
WITH towns AS (
    SELECT annee, tour, ville, candidat_id, sum(nb_voix) AS n FROM presidential_votes GROUP BY ALL
), nation AS (
    SELECT annee, tour, candidat_id, sum(n) / sum(sum(n)) OVER (PARTITION BY annee, tour) AS share
    FROM towns GROUP BY annee, tour, candidat_id
), totals AS (
    SELECT annee, tour, ville, sum(n) AS total FROM towns GROUP BY ALL HAVING total > 0
), compared AS (
    SELECT ville, annee, tour, sum(abs(coalesce(n, 0) / total - share)) / 2 AS distance,
        first(candidat_id ORDER BY n DESC NULLS LAST, candidat_id)
            = first(candidat_id ORDER BY share DESC, candidat_id) AS hit
    FROM totals
    JOIN nation USING (annee, tour)
    LEFT JOIN towns USING (annee, tour, ville, candidat_id)
    GROUP BY ALL
)
SELECT ville, count(*)::INT AS n_rounds, (count(*) FILTER (hit))::INT AS n_hits,
    avg(distance) AS mean_distance, max(distance) AS max_distance
FROM compared
GROUP BY ville
