-- The resistance fact over all years.
SELECT report_year, infection_id, pathogen_id, antibiotic_id, total_bcis, total_bcis_ast,
    if(isfinite(COLUMNS('^rate_.*')), COLUMNS('^rate_.*'), NULL) AS '\0'
FROM pathogen_antibiotic_coverage
LEFT JOIN (${dim_infection}) ON specimen = raw_infection_type
LEFT JOIN (${dim_pathogen}) USING (pathogen_name)
JOIN (${dim_antibiotic}) USING (antibiotic_name)
