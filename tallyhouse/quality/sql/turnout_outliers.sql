-- uses: current_presidential_lines
WITH centred AS (
    SELECT ville, code, annee, tour, votants_urne / inscrits AS turnout,
        median(turnout) OVER town AS town_median
    FROM current_presidential_lines
    WHERE inscrits > 0 AND votants_urne IS NOT NULL
    WINDOW town AS (PARTITION BY ville, annee, tour)
    QUALIFY count(*) OVER town >= 10
), spread AS (
    SELECT *, median(abs(turnout - town_median)) OVER (PARTITION BY ville, annee, tour) AS mad
    FROM centred
)
SELECT *, 0.6745 * (turnout - town_median) / mad AS score
FROM spread
WHERE mad > 0 AND abs(score) > 3.5
