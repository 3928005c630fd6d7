SELECT prenom, nom, min(entry_no) AS entry_no FROM candidate_entries GROUP BY ALL
