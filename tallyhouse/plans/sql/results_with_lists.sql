SELECT r.*, libelle, parti FROM stored_results r JOIN candidate_entries ON entry_no = candidat_id
