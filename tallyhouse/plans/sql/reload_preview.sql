-- uses: municipal_facts
WITH old AS (
    SELECT annee, num_tour, candidat_id, nom, prenom, nb_voix FROM stored_results
), new AS (
    SELECT annee, num_tour, candidat_id, nom, prenom, nb_voix FROM municipal_facts
), fates AS (
    SELECT *, 'kept' AS fate FROM (FROM old INTERSECT ALL FROM new)
    UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT ALL FROM new)
    UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT ALL FROM old)
), counted AS (
    SELECT annee, num_tour, candidat_id,
        count(*) FILTER (fate = 'kept') AS n_kept,
        count(*) FILTER (fate = 'removed') AS n_removed,
        count(*) FILTER (fate = 'added') AS n_added,
        coalesce(sum(nb_voix) FILTER (fate <> 'added'), 0)::BIGINT AS votes_before,
        coalesce(sum(nb_voix) FILTER (fate <> 'removed'), 0)::BIGINT AS votes_after
    FROM fates GROUP BY ALL
)
SELECT *, CASE
    WHEN sum(n_kept + n_added) OVER (PARTITION BY annee, num_tour) = 0 THEN 'election_lost'
    WHEN n_kept + n_added = 0 THEN 'lost'
    WHEN n_kept + n_removed = 0 THEN 'new'
    WHEN n_removed + n_added > 0 THEN 'changed'
    ELSE 'same' END AS outcome
FROM counted
