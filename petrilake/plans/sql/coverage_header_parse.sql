SELECT file_path, line_no, has_header, well_formed, cells[1] AS area_name,
    floats[2] AS bcis_per_million, ints[3] AS total_isolates, floats[4] AS isolates_per_million,
    ints[5] AS isolates_with_ast, floats[6] AS ast_result
FROM (${headed_cells})
WHERE family = 'maps'
