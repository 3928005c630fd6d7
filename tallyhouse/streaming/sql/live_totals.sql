-- uses: current_cells
SELECT annee, tour, replace(regexp_replace(header, '^NB_VOIX_', ''), '_', ' ') AS label,
    sum(nb_voix)::BIGINT AS votes, count(DISTINCT (ville, code)) AS n_stations,
    votes / nullif(sum(votes) OVER (PARTITION BY annee, tour), 0) AS share
FROM current_cells
WHERE scrutin = 'presidentielle'
GROUP BY annee, tour, label
