-- uses: alias_table, white_space
WITH cells AS (
    SELECT line_id, unnest(colonnes).colonne AS colonne,
        generate_subscripts(colonnes, 1)::INT AS col_no
    FROM municipal_lines
), keyed AS (
    SELECT *,
        upper(replace(lower(trim(colonne, (FROM white_space))), ' ', '_')) AS alias
    FROM cells
)
SELECT line_id, col_no, colonne, candidat_id FROM keyed LEFT JOIN alias_table USING (alias)
