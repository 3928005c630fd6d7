-- uses: vote_facts
SELECT load_no, line_id, col_no, nb_voix, num_tour, annee, candidat_id
FROM vote_facts WHERE scrutin = 'municipale'
