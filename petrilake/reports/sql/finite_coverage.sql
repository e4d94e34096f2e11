-- All coverage rows, with non-finite floats as null.
SELECT report_year, raw_infection_type, area_name,
    if(isfinite(bcis_per_million), bcis_per_million, NULL) AS bcis_per_million,
    total_isolates,
    if(isfinite(isolates_per_million), isolates_per_million, NULL) AS isolates_per_million,
    isolates_with_ast,
    if(isfinite(ast_result), ast_result, NULL) AS ast_result
FROM coverage_maps
