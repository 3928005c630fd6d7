-- uses: list_cells
SELECT label, count(*) AS n_cells, (sum(count(*)) OVER ())::BIGINT AS total_cells
FROM list_cells
GROUP BY label
QUALIFY n_cells >= 0.004 * total_cells
