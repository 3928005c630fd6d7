SELECT annee, tour, to_timestamp(floor(epoch(publie_le) / 3600) * 3600) AS hour_start,
    count(*) AS n_lines, count(DISTINCT ville) AS n_towns,
    count(*) FILTER (bureau IS NULL OR exprimes IS NULL) AS n_incomplete,
    coalesce(sum(l.exprimes), 0)::BIGINT AS exprimes
FROM (SELECT DISTINCT ON (line_id) * FROM presidential_lines) l
GROUP BY annee, tour, hour_start
