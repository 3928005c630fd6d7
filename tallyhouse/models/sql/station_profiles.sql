-- uses: presidential_votes
SELECT annee, ville, code,
    sum(if(bloc = 'AUBE', nb_voix, 0)) / sum(nb_voix) AS share_aube,
    sum(if(bloc = 'CIME', nb_voix, 0)) / sum(nb_voix) AS share_cime,
    sum(if(bloc = 'MIDI', nb_voix, 0)) / sum(nb_voix) AS share_midi,
    sum(if(bloc = 'RIVE', nb_voix, 0)) / sum(nb_voix) AS share_rive,
    sum(if(bloc = 'SOIR', nb_voix, 0)) / sum(nb_voix) AS share_soir,
    sum(if(bloc = 'VAL', nb_voix, 0)) / sum(nb_voix) AS share_val
FROM presidential_votes
WHERE tour = 1 AND bloc IN ('AUBE', 'CIME', 'MIDI', 'RIVE', 'SOIR', 'VAL')
GROUP BY annee, ville, code
HAVING sum(nb_voix) >= 50
