-- uses: alias_claims
SELECT alias, max(entry_no) AS candidat_id FROM alias_claims GROUP BY alias
