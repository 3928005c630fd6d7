-- uses: alias_table, alias_claims
WITH claims AS (
    SELECT alias, count(*) AS entries, count(DISTINCT (prenom, nom)) AS people,
        max(entry_no) AS own_id
    FROM alias_claims GROUP BY alias
), cases AS (
    SELECT *, unnest(['contested', 'redirected', 'dangling']) AS problem
    FROM alias_table LEFT JOIN claims USING (alias)
)
SELECT alias, problem, coalesce(entries, 0) AS n_entries, coalesce(people, 0) AS n_people,
    candidat_id
FROM cases
WHERE CASE problem
    WHEN 'contested' THEN entries > 1
    WHEN 'redirected' THEN candidat_id <> own_id
    ELSE candidat_id IS NULL
END
