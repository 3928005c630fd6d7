-- uses: party_dimension, candidate_dimension, indicator_table, presidential_facts, municipal_facts
SELECT 'resultats_presidentielles' AS table_name, count(*) AS n_rows, min(id) AS min_id,
    max(id) AS max_id, count(DISTINCT candidat_id) AS n_candidates,
    coalesce(sum(nb_voix), 0)::BIGINT AS votes
FROM presidential_facts
UNION ALL
SELECT 'resultats_municipales', count(*), min(id), max(id), count(DISTINCT candidat_id),
    coalesce(sum(nb_voix), 0)::BIGINT
FROM municipal_facts
UNION ALL SELECT 'parti_politique', count(*), min(id), max(id), NULL, NULL FROM party_dimension
UNION ALL SELECT 'candidat', count(*), min(id), max(id), NULL, NULL FROM candidate_dimension
UNION ALL SELECT 'donnees_villes', count(*), min(id), max(id), NULL, NULL FROM indicator_table
