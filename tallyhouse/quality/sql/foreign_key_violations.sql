SELECT 'result_candidate' AS relation, candidat_id::VARCHAR AS missing_key, count(*) AS n_rows
FROM stored_results ANTI JOIN candidate_entries ON entry_no = candidat_id
WHERE candidat_id IS NOT NULL
GROUP BY candidat_id
UNION ALL
SELECT 'candidate_party', parti, count(*)
FROM candidate_entries ANTI JOIN party_labels ON signification = parti AND bloc IS NOT NULL
WHERE parti IS NOT NULL
GROUP BY parti
