-- uses: known_values
WITH scored AS (
    SELECT *, (value - avg(value) OVER w) / stddev_samp(value) OVER w AS z,
        (value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0) AS scaled
    FROM known_values
    WINDOW w AS (PARTITION BY measure, annee, trimestre)
)
SELECT measure, ville, annee, trimestre, value,
    CASE WHEN scaled IS NULL THEN NULL WHEN abs(z) <= 1e-6 THEN 0 ELSE z END AS zscore, scaled
FROM scored
