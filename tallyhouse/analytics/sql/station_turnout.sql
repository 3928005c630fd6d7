-- uses: current_presidential_lines
SELECT annee, tour, ville, code, inscrits, votants_urne, votants_urne / inscrits AS turnout
FROM current_presidential_lines
WHERE inscrits > 0 AND votants_urne BETWEEN 0 AND inscrits
