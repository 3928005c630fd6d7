-- uses: result_lines
SELECT scrutin, line_id, ville, regexp_extract(bureau, '[0-9]+') AS code, annee, tour, bureau,
    exprimes
FROM result_lines
WHERE code <> ''
QUALIFY row_number() OVER (
    PARTITION BY scrutin, ville, code, annee, tour ORDER BY publie_le DESC, line_id DESC
) = 1
