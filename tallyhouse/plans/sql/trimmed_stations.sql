-- uses: repaired_stations, white_space
SELECT line_id, nullif(trim(bureau, (FROM white_space)), '') AS bureau
FROM repaired_stations
