-- uses: unemployment_cells
SELECT ze2020, libze2020, period, annee, num_trimestre FROM unemployment_cells
