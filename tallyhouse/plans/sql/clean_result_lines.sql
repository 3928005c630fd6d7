-- uses: white_space
WITH tidy AS (
    SELECT line_id, fichier,
        nullif(trim(replace(bureau, chr(65533), ''), (FROM white_space)), '')
            AS bureau,
        [if(isnan(n), NULL, n) FOR n IN [inscrits, exprimes, votants, enveloppes, nuls, procurations]]
            AS counts,
        [e.colonne FOR e IN colonnes] AS headers,
        [if(isnan(e.valeur), NULL, e.valeur) FOR e IN colonnes] AS votes
    FROM municipal_lines
)
SELECT min(line_id) AS line_id, fichier, bureau, counts[1] AS inscrits, counts[2] AS exprimes,
    count(*) AS n_copies
FROM tidy
WHERE bureau IS NOT NULL OR list_count(counts) > 0 OR list_count(votes) > 0
GROUP BY fichier, bureau, counts, headers, votes
