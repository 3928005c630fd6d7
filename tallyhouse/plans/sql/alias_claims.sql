SELECT upper(libelle) AS alias, entry_no, prenom, nom FROM candidate_entries
UNION
SELECT replace(upper(libelle), ' ', '_'), entry_no, prenom, nom FROM candidate_entries
UNION
SELECT upper(prenom || ' ' || nom), entry_no, prenom, nom FROM candidate_entries
WHERE prenom IS NOT NULL AND nom IS NOT NULL
