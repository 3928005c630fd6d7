-- uses: first_round_blocs, known_values, unemployment_rates
WITH towns AS (
    SELECT ville, annee, sum(n)::BIGINT AS votes,
        sum(if(bloc = 'AUBE', share, 0)) AS share_aube,
        sum(if(bloc = 'CIME', share, 0)) AS share_cime,
        sum(if(bloc = 'MIDI', share, 0)) AS share_midi,
        sum(if(bloc = 'RIVE', share, 0)) AS share_rive,
        sum(if(bloc = 'SOIR', share, 0)) AS share_soir,
        sum(if(bloc = 'VAL', share, 0)) AS share_val,
        first(bloc ORDER BY n DESC, bloc) AS leading_bloc
    FROM first_round_blocs GROUP BY ville, annee
), readings AS (
    FROM known_values UNION ALL SELECT 'taux_chomage', * FROM unemployment_rates
), latest AS (
    SELECT t.ville, t.annee, measure, first(value ORDER BY r.annee DESC, trimestre DESC) AS value
    FROM towns t JOIN readings r ON r.ville = t.ville AND t.annee - r.annee IN (1, 2)
    GROUP BY t.ville, t.annee, measure
)
SELECT towns.*, max(value) FILTER (measure = 'taux_chomage') AS taux_chomage,
    max(value) FILTER (measure = 'taux_criminalite') AS taux_criminalite,
    max(value) FILTER (measure = 'taux_pauvrete') AS taux_pauvrete,
    max(value) FILTER (measure = 'revenu_median') AS revenu_median
FROM towns LEFT JOIN latest USING (ville, annee)
GROUP BY ALL
