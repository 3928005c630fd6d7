-- uses: result_lines, distinct_cells, vote_facts
WITH received AS (
    SELECT scrutin, fichier, count(*) AS rows_in, count(DISTINCT line_id) AS n_lines
    FROM result_lines GROUP BY ALL
), cells AS (
    SELECT scrutin, fichier, count(*) AS n, sum(nb_voix) AS votes FROM distinct_cells GROUP BY ALL
), facts AS (
    SELECT scrutin, fichier, count(*) AS n, sum(nb_voix) AS votes FROM vote_facts GROUP BY ALL
)
SELECT received.*, coalesce(cells.n, 0) AS n_cells, coalesce(cells.votes, 0)::BIGINT AS source_votes,
    coalesce(facts.n, 0) AS n_facts, coalesce(facts.votes, 0)::BIGINT AS loaded_votes,
    CASE sign(n_facts - n_cells) WHEN 0 THEN 'complete' WHEN 1 THEN 'excess' ELSE 'short' END
        AS outcome
FROM received LEFT JOIN cells USING (scrutin, fichier) LEFT JOIN facts USING (scrutin, fichier)
