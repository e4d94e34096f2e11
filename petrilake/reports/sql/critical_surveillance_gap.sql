SELECT area_name, report_year, testing_density, ast_completeness, ${gap} AS is_gap,
    if(is_gap, '#D32F2F', '#E0E0E0') AS gap_colour
FROM (${area_years})
