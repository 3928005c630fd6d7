-- uses: current_cells
WITH lists AS (
    SELECT ville, annee, tour, replace(header, '_', ' ') AS name, sum(nb_voix)::BIGINT AS votes
    FROM current_cells
    WHERE scrutin = 'municipale'
    GROUP BY ville, annee, tour, name
    QUALIFY tour = max(tour) OVER (PARTITION BY ville, annee)
)
SELECT ville, annee, tour, name AS winner, votes,
    votes / nullif(sum(votes) OVER town, 0) AS share, lead(name) OVER standing AS runner_up,
    votes - lead(votes) OVER standing AS margin, (count(*) OVER town)::INT AS n_lists
FROM lists
WINDOW town AS (PARTITION BY ville, annee), standing AS (town ORDER BY votes DESC, name)
QUALIFY row_number() OVER standing = 1
