-- uses: current_lines, white_space
WITH named AS (
    SELECT ville, code, annee, tour,
        upper(trim(bureau[instr(bureau, ' - ') + 3:], (FROM white_space))) AS name
    FROM current_lines
    WHERE scrutin = 'municipale' AND contains(bureau, ' - ')
), changes AS (
    SELECT * FROM named
    WHERE name <> '' AND NOT contains(name, chr(65533))
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY ville, code ORDER BY annee, tour)
)
SELECT ville, code, (row_number() OVER w)::INT AS version, name, annee AS from_annee,
    tour AS from_tour, lead(annee) OVER w AS until_annee, lead(tour) OVER w AS until_tour
FROM changes
WINDOW w AS (PARTITION BY ville, code ORDER BY annee, tour)
