-- CSV cannot tell an empty text from a missing one.
SELECT * REPLACE (nullif(nom, '') AS nom, nullif(prenom, '') AS prenom) FROM stored_results
