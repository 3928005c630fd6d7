WITH lines AS (
    SELECT DISTINCT line_id, fichier,
        [if(isfinite(n), n, NULL)
            FOR n IN [inscrits, votants, enveloppes, nuls, exprimes, procurations]] AS counts,
        [if(isfinite(e.valeur), e.valeur, NULL) FOR e IN coalesce(colonnes, [])] AS votes
    FROM municipal_lines
), gaps AS (
    SELECT line_id, fichier,
        unnest(['list_sum', 'envelopes', 'signatures', 'over_registered']) AS rule,
        unnest([
            if(list_count(votes) = len(votes), list_sum(votes), NULL) - counts[5],
            counts[5] + counts[4] - counts[3],
            counts[2] - counts[3],
            counts[2] - counts[1]
        ]) AS gap
    FROM lines
)
SELECT line_id, rule, fichier, gap FROM gaps
WHERE if(rule = 'over_registered', gap, abs(gap)) > 1e-6
UNION ALL
SELECT line_id, 'missing', fichier, NULL FROM lines
WHERE len(votes) = 0 OR list_count(counts || votes) < len(counts || votes)
UNION ALL
SELECT line_id, 'not_a_count', fichier, NULL FROM lines
WHERE len([n FOR n IN counts || votes IF n < 0 OR n <> floor(n)]) > 0
