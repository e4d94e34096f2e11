SELECT report_year, infection_type, raw_infection_type, area_name,
    bcis_per_million, total_isolates, isolates_per_million, isolates_with_ast, ast_result
FROM (${coverage_records})
