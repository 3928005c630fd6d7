-- uses: known_values
WITH known AS (
    SELECT ville, annee * 4 + trimestre - 1 AS q, value FROM known_values
    WHERE measure = 'taux_pauvrete' AND annee BETWEEN 2003 AND 2026
), grid AS (
    SELECT ville, unnest(range(2003 * 4, 2027 * 4))::INT AS q FROM (SELECT DISTINCT ville FROM known)
)
SELECT g.ville, g.q // 4 AS annee, g.q - g.q // 4 * 4 + 1 AS trimestre,
    if(b.q > a.q, a.value + (b.value - a.value) * (g.q - a.q) / (b.q - a.q), a.value)
        AS taux_pauvrete,
    CASE
        WHEN a.q IS NULL THEN 'unknown'
        WHEN a.q = g.q THEN 'observed'
        WHEN b.q IS NULL THEN 'carried'
        ELSE 'interpolated'
    END AS source
FROM grid g
ASOF LEFT JOIN known a ON a.ville = g.ville AND a.q <= g.q
ASOF LEFT JOIN known b ON b.ville = g.ville AND b.q >= g.q
