-- uses: series_rows
SELECT measure, ville, annee, trimestre, max(value) AS value
FROM series_rows
WHERE ville IS NOT NULL AND annee IS NOT NULL AND trimestre BETWEEN 1 AND 4 AND isfinite(value)
GROUP BY ALL
