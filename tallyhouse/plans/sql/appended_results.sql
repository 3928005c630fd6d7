-- uses: municipal_facts
SELECT * FROM stored_results
UNION ALL
SELECT * REPLACE (f.id + (SELECT coalesce(max(id), 0) FROM stored_results) AS id)
FROM municipal_facts f
