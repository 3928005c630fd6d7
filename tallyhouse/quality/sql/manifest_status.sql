-- uses: result_lines
WITH parsed AS (
    SELECT fichier, count(DISTINCT (scrutin, line_id)) AS n FROM result_lines GROUP BY fichier
), named AS (
    SELECT fichier, load_no, n FROM election_manifest FULL JOIN parsed USING (fichier)
)
SELECT fichier, load_no,
    CASE
        WHEN load_no IS NULL THEN 'undeclared'
        WHEN n > 0 THEN 'parsed'
        WHEN fichier || '.csv' IN (SELECT file_path FROM raw_files)
            OR fichier || '.xlsx' IN (SELECT file_path FROM raw_files)
            OR fichier || '.xls' IN (SELECT file_path FROM raw_files) THEN 'raw'
        ELSE 'missing'
    END AS status,
    coalesce(n, 0) AS n_lines, count(load_no) OVER (PARTITION BY fichier) AS n_declared
FROM named
