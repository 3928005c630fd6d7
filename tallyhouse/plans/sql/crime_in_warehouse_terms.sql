SELECT ville, trimestre AS num_trimestre, annee, taux_criminalite FROM crime_rates
