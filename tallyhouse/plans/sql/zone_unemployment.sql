-- uses: long_unemployment
SELECT * FROM long_unemployment WHERE libze2020 = 'Métravelle'
