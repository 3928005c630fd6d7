SELECT 'presidentielle' AS scrutin, line_id, fichier, ville, annee, tour, publie_le, bureau,
    exprimes::DOUBLE AS exprimes, colonnes::STRUCT(colonne VARCHAR, valeur DOUBLE)[] AS colonnes
FROM presidential_lines
UNION ALL
SELECT 'municipale', line_id, fichier, ville, annee, tour, publie_le, bureau, exprimes, colonnes
FROM municipal_lines
