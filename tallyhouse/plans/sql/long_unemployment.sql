-- uses: unemployment_cells
SELECT ze2020, libze2020, annee, num_trimestre, taux_chomage FROM unemployment_cells
