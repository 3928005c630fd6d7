-- uses: current_lines
SELECT DISTINCT c.ville, code, c.annee, c.tour, line_id, publie_le, circonscription, inscrits,
    votants_urne, p.exprimes
FROM current_lines c JOIN presidential_lines p USING (line_id)
WHERE scrutin = 'presidentielle'
