SELECT * EXCLUDE (geo_point_2d, geo_shape, colonnes) FROM presidential_lines
