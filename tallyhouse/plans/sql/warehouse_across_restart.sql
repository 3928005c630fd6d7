-- uses: warehouse_report
SELECT 'restarted' AS phase, table_name, n_rows, max_id, votes FROM warehouse_report
UNION ALL
SELECT 'stopped', table_name, 0, NULL, 0 * votes FROM warehouse_report
WHERE table_name <> 'resultats_municipales'
UNION ALL
SELECT 'stopped', 'resultats_municipales', count(*), max(id), coalesce(sum(nb_voix), 0)::BIGINT
FROM stored_results
