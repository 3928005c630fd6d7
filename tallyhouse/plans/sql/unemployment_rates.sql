-- uses: long_unemployment
SELECT libze2020 AS ville, annee, num_trimestre, max(taux_chomage) AS taux_chomage
FROM long_unemployment
WHERE libze2020 IS NOT NULL AND isfinite(taux_chomage)
GROUP BY ALL
