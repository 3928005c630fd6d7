-- uses: turnout_columns
SELECT * FROM turnout_columns
WHERE bureau IS NOT NULL OR coalesce(
    circonscription, inscrits, abstentions, votants_urne, votants_emarg, blancs, nuls, exprimes
) IS NOT NULL
