-- uses: vote_facts, alias_table
SELECT entry_no AS candidat_id, libelle, count(alias) AS n_aliases,
    if(count(alias) = 0, 'shadowed', 'unused') AS reason
FROM candidate_entries LEFT JOIN alias_table a ON a.candidat_id = entry_no
WHERE entry_no NOT IN (SELECT candidat_id FROM vote_facts)
GROUP BY entry_no, libelle
