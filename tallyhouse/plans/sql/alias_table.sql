-- uses: generated_aliases, winning_overrides
SELECT variante AS alias, g.candidat_id, 'override' AS origin
FROM winning_overrides LEFT JOIN generated_aliases g ON g.alias = cible
UNION ALL
SELECT alias, candidat_id, 'generated' FROM generated_aliases
WHERE alias NOT IN (SELECT variante FROM alias_overrides)
