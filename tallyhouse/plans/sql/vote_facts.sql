-- uses: declared_cells
SELECT row_number() OVER (PARTITION BY scrutin ORDER BY load_no, load_rank, line_id, col_no) AS id,
    nom, prenom, c.*
FROM declared_cells c JOIN candidate_entries ON entry_no = candidat_id
