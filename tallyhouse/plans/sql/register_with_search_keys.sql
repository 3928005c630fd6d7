SELECT *, upper(libelle) AS search_key FROM candidate_entries
