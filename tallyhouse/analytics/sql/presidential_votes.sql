-- uses: station_votes
SELECT * FROM station_votes WHERE scrutin = 'presidentielle'
