SELECT line_id, 'URNE' AS label, votants_urne AS value FROM presidential_lines
UNION ALL
SELECT line_id, 'EMARG', votants_emarg FROM presidential_lines
