-- uses: candidate_dimension, party_dimension
SELECT c.id AS candidat_id, nom, prenom, bord AS bloc
FROM candidate_dimension c LEFT JOIN party_dimension p ON p.id = parti_politique_id
