-- uses: first_round_blocs
WITH pairs AS (
    SELECT a.ville, a.annee, max(b.annee) AS previous_annee
    FROM first_round_blocs a JOIN first_round_blocs b ON a.ville = b.ville AND b.annee < a.annee
    GROUP BY ALL
), shares AS (
    SELECT p.ville, p.annee, bloc, previous_annee,
        sum(if(b.annee = p.annee, b.share, 0)) AS share,
        sum(if(b.annee = p.annee, 0, b.share)) AS previous_share
    FROM pairs p
    JOIN first_round_blocs b ON b.ville = p.ville AND b.annee IN (p.annee, previous_annee)
    GROUP BY p.ville, p.annee, bloc, previous_annee
)
SELECT *, share - previous_share AS swing,
    sum(abs(swing)) OVER (PARTITION BY ville, annee) / 2 AS volatility
FROM shares
