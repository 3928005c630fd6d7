SELECT line_id, upper(header) AS label, if(isnan(cell), NULL, cell) AS value
FROM municipal_lines
UNPIVOT INCLUDE NULLS (
    cell FOR header IN (inscrits, votants, enveloppes, nuls, exprimes, procurations)
)
