-- uses: presidential_votes
SELECT ville, annee, bloc, sum(nb_voix) AS n,
    n / sum(n) OVER (PARTITION BY ville, annee) AS share
FROM presidential_votes
WHERE tour = 1 AND bloc IS NOT NULL
GROUP BY ville, annee, bloc
QUALIFY sum(n) OVER (PARTITION BY ville, annee) > 0
