-- uses: distinct_cells, alias_table, white_space
WITH named AS (
    SELECT c.*, load_no, annee, tour AS num_tour, listes,
        replace(lower(trim(colonne, (FROM white_space))), ' ', '_') AS list_key
    FROM distinct_cells c JOIN election_manifest USING (scrutin, fichier)
), labelled AS (
    SELECT * EXCLUDE (listes),
        coalesce(CASE
            WHEN scrutin = 'municipale' THEN list_contains(listes, list_key)
            WHEN annee = 2017 THEN starts_with(colonne, 'nb_voix_')
            ELSE true
        END, false) AS selected,
        upper(CASE
            WHEN scrutin = 'municipale' THEN list_key
            WHEN annee = 2017 THEN replace(replace(colonne, 'nb_voix_', ''), '_', ' ')
            ELSE colonne
        END) AS label,
        if(scrutin = 'municipale', list_position(listes, list_key), col_no) AS load_rank
    FROM named
)
SELECT labelled.*, if(selected, a.candidat_id, NULL) AS candidat_id
FROM labelled LEFT JOIN alias_table a ON a.alias = label
