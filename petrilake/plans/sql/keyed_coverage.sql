-- The coverage fact over all years.
SELECT report_year, geography_id, infection_id,
    if(isfinite(bcis_per_million), bcis_per_million, NULL) AS bcis_per_million,
    total_isolates,
    if(isfinite(isolates_per_million), isolates_per_million, NULL) AS isolates_per_million,
    isolates_with_ast,
    if(isfinite(ast_result), ast_result, NULL) AS ast_result
FROM coverage_maps
LEFT JOIN (${dim_geography}) USING (area_name)
LEFT JOIN (${dim_infection}) USING (raw_infection_type)
