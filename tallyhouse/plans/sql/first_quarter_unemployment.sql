SELECT ze2020, libze2020, if(isnan(COLUMNS('(.*_t1.*)')), NULL, COLUMNS('(.*_t1.*)')) AS "\1"
FROM unemployment_wide
