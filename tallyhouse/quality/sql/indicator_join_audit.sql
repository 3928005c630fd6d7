-- uses: series_rows
WITH judged AS (
    SELECT measure, ville, annee, count(*) AS copies,
        CASE
            WHEN ville IS NULL OR annee IS NULL OR coalesce(trimestre, 0) NOT BETWEEN 1 AND 4
                THEN 'bad_key'
            WHEN ville NOT IN (SELECT libze2020 FROM unemployment_wide WHERE libze2020 IS NOT NULL)
                THEN 'unknown_town'
            WHEN annee NOT BETWEEN 2003 AND 2025 THEN 'outside_span'
            WHEN count(*) OVER (PARTITION BY measure, ville, annee, trimestre) > 1 THEN 'conflict'
            ELSE 'joined'
        END AS outcome
    FROM series_rows
    GROUP BY measure, ville, annee, trimestre, value
)
SELECT measure, annee, outcome, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
    count(DISTINCT ville) AS n_towns
FROM judged
GROUP BY ALL
