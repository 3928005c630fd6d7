-- uses: distinct_cells
WITH histories AS (
    SELECT ville, regexp_extract(bureau, '[0-9]+') AS code, annee, tour,
        first(line_id ORDER BY publie_le, line_id) AS first_id,
        last(line_id ORDER BY publie_le, line_id) AS last_id,
        count(DISTINCT line_id) AS n_versions,
        (epoch_us(max(publie_le)) - epoch_us(min(publie_le))) // 1000000 AS delay_seconds
    FROM presidential_lines
    WHERE code <> ''
    GROUP BY ALL
), compared AS (
    SELECT ville, code, annee, tour, colonne,
        (sum(nb_voix) FILTER (line_id = first_id))::BIGINT AS first_votes,
        (sum(nb_voix) FILTER (line_id = last_id))::BIGINT AS last_votes, n_versions, delay_seconds
    FROM (SELECT *, unnest([first_id, last_id]) AS line_id FROM histories WHERE n_versions > 1)
    JOIN distinct_cells USING (line_id)
    WHERE scrutin = 'presidentielle' AND colonne IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM compared WHERE first_votes IS DISTINCT FROM last_votes
