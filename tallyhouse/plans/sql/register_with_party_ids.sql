-- uses: candidate_dimension
SELECT e.*, parti_politique_id FROM candidate_entries e JOIN candidate_dimension ON id = entry_no
