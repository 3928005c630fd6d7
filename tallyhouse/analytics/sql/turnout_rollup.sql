-- uses: current_presidential_lines
SELECT annee, tour,
    CASE grouping(ville, circonscription) WHEN 0 THEN 'district' WHEN 1 THEN 'town' ELSE 'nation' END
        AS level,
    ville, circonscription, count(*) AS n_stations, sum(l.inscrits)::BIGINT AS inscrits,
    sum(votants_urne)::BIGINT AS votants, sum(l.exprimes)::BIGINT AS exprimes,
    votants / sum(l.inscrits) AS turnout,
    (votants - sum(l.exprimes)) / nullif(votants, 0) AS invalid_rate
FROM current_presidential_lines l
WHERE l.inscrits > 0 AND l.exprimes BETWEEN 0 AND votants_urne AND votants_urne <= l.inscrits
GROUP BY annee, tour, ROLLUP (ville, circonscription)
