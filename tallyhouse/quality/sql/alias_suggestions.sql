-- uses: list_cells, white_space
WITH targets AS (
    SELECT replace(upper(trim(libelle, (FROM white_space))), '_', ' ') AS target,
        max(entry_no) AS candidat_id
    FROM candidate_entries GROUP BY 1
), unregistered AS (
    SELECT label FROM list_cells EXCEPT SELECT target FROM targets
), letters AS (
    -- DuckDB counts edits in bytes, so each non-ASCII letter gets a one-byte stand-in that
    -- upper-case text does not use: a lower-case letter or a control character.
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide,
        list_aggr([chr(n::INT) FOR n IN range(97, 123) || range(14, 28)], 'string_agg', '') AS narrow
    FROM (
        SELECT unnest(regexp_extract_all(label, '[^\x00-\x7f]')) AS letter
        FROM (SELECT label FROM unregistered UNION ALL SELECT target FROM targets)
    )
), pairs AS (
    SELECT label, target, candidat_id, levenshtein(a.bytes, b.bytes)::INT AS distance
    FROM (SELECT label, translate(label, wide, narrow) AS bytes FROM unregistered, letters) a
    JOIN (SELECT targets.*, translate(target, wide, narrow) AS bytes FROM targets, letters) b
        ON abs(length(label) - length(target)) <= 2
)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY distance, target))::INT AS rank,
    target, distance, candidat_id
FROM pairs
WHERE distance <= 2
QUALIFY rank <= 3
