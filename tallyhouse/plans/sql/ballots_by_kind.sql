-- uses: municipal_counts
SELECT 'municipale' AS scrutin, * FROM municipal_counts WHERE label IN ('EXPRIMES', 'NULS')
UNION ALL
SELECT 'presidentielle', line_id, upper(header), cell
FROM presidential_lines UNPIVOT INCLUDE NULLS (cell FOR header IN (exprimes, blancs, nuls))
