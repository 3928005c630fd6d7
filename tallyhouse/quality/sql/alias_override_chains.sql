-- uses: winning_overrides, generated_aliases
WITH RECURSIVE ending(variante, final_alias, hops) AS (
    SELECT variante, cible, 1 FROM winning_overrides
    WHERE cible NOT IN (SELECT variante FROM winning_overrides)
    UNION ALL
    SELECT o.variante, final_alias, hops + 1
    FROM ending JOIN winning_overrides o ON o.cible = ending.variante
)
SELECT variante,
    CASE WHEN hops IS NULL THEN 'cycle' WHEN candidat_id IS NULL THEN 'dangling' ELSE 'resolved' END
        AS status,
    final_alias, hops, candidat_id
FROM winning_overrides
LEFT JOIN ending USING (variante)
LEFT JOIN generated_aliases g ON g.alias = final_alias
