-- The pathogen fact over all years.
SELECT report_year, infection_id, pathogen_id, ctas_reported, ctas_ast_80, total_bcis,
    total_bcis_ast,
    if(isfinite(rate_median), rate_median, NULL) AS rate_median
FROM pathogen_infection_coverage
LEFT JOIN (${dim_infection}) ON specimen = raw_infection_type
LEFT JOIN (${dim_pathogen}) USING (pathogen_name)
