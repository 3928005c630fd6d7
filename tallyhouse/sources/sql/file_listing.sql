SELECT file_path, regexp_extract(file_path, '(?s)(.*)\.', 1) AS stem,
    split_part(file_path, '.', -1) AS format, modified_at
FROM raw_files
WHERE regexp_full_match(file_path, '[^/]*\.(csv|xlsx|xls)')
