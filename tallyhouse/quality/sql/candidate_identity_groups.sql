-- uses: alias_claims
WITH RECURSIVE links AS (
    SELECT DISTINCT a.entry_no AS near, b.entry_no AS far
    FROM alias_claims a JOIN alias_claims b USING (alias)
), reach(entry_no, other) AS (
    SELECT entry_no, entry_no FROM candidate_entries
    UNION
    SELECT entry_no, far FROM reach JOIN links ON near = other
), grouped AS (
    SELECT entry_no, min(other) AS group_id FROM reach GROUP BY entry_no
)
SELECT entry_no, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT parti) OVER (PARTITION BY group_id) AS n_parties
FROM grouped JOIN candidate_entries USING (entry_no)
