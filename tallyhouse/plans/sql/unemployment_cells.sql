SELECT zone_row, ze2020, libze2020, period,
    regexp_extract(period, 'a(\d+)_t', 1)::INT AS annee,
    regexp_extract(period, '_t(\d+)', 1)::INT AS num_trimestre,
    if(isnan(rate), NULL, rate) AS taux_chomage
FROM (SELECT row_number() OVER () AS zone_row, * FROM unemployment_wide)
UNPIVOT INCLUDE NULLS (rate FOR period IN (COLUMNS('^a\d+_t\d+$')))
