SELECT * FROM candidate_entries WHERE COLUMNS(*) IS NOT NULL
