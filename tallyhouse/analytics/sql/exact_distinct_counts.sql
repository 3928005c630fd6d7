-- uses: list_cells
WITH lines AS (
    SELECT annee, count(*) AS n_rows, count(DISTINCT ville) AS n_towns,
        count(DISTINCT (ville, regexp_extract(bureau, '[0-9]+')))
            FILTER (regexp_matches(bureau, '[0-9]')) AS n_stations
    FROM municipal_lines GROUP BY ROLLUP (annee)
), lists AS (
    SELECT annee, count(DISTINCT label) AS n FROM list_cells GROUP BY ROLLUP (annee)
)
SELECT lines.*, coalesce(n, 0) AS n_lists
FROM lines LEFT JOIN lists ON lines.annee IS NOT DISTINCT FROM lists.annee
