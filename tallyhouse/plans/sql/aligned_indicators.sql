-- uses: unemployment_cells, series_rows
WITH zones AS (
    SELECT DISTINCT ze2020, libze2020 AS ville,
        list(struct_pack(annee, num_trimestre, taux_chomage) ORDER BY period) AS cells
    FROM unemployment_cells
    WHERE libze2020 IS NOT NULL
    GROUP BY zone_row, ze2020, libze2020
), spine AS (
    SELECT ville, unnest(cells, recursive := true) FROM zones
), series AS (
    SELECT DISTINCT measure, ville, annee, trimestre AS num_trimestre, value FROM series_rows
)
SELECT spine.*, c.value AS taux_criminalite, p.value AS taux_pauvrete, i.value::INT AS revenu_median
FROM spine
LEFT JOIN (FROM series WHERE measure = 'taux_criminalite') c USING (ville, annee, num_trimestre)
LEFT JOIN (FROM series WHERE measure = 'taux_pauvrete') p USING (ville, annee, num_trimestre)
LEFT JOIN (FROM series WHERE measure = 'revenu_median') i USING (ville, annee, num_trimestre)
