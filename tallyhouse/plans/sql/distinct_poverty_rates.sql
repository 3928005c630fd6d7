SELECT DISTINCT * REPLACE (if(isnan(taux_pauvrete), NULL, taux_pauvrete) AS taux_pauvrete)
FROM poverty_rates
