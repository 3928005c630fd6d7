SELECT line_id, replace(bureau, chr(65533), '') AS bureau FROM municipal_lines
