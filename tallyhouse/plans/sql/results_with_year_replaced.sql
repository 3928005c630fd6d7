-- uses: municipal_facts
WITH kept AS (
    SELECT * FROM stored_results WHERE annee IS DISTINCT FROM 2014
), reloaded AS (
    SELECT (SELECT coalesce(max(id), 0) FROM kept) + row_number() OVER (ORDER BY f.id),
        f.* EXCLUDE (id)
    FROM municipal_facts f WHERE annee = 2014
)
SELECT annee, num_tour, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
    coalesce(sum(nb_voix), 0)::BIGINT AS votes
FROM (FROM kept UNION ALL FROM reloaded)
GROUP BY ALL
