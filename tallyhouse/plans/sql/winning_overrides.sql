SELECT variante, cible FROM alias_overrides
QUALIFY row_number() OVER (PARTITION BY variante ORDER BY override_no DESC) = 1
