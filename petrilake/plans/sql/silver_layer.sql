-- The body of a WITH clause that defines the six silver tables from landing_lines.
coverage_maps AS (${silver_coverage_maps}),
macro_coverage AS (${silver_macro_coverage}),
pathogen_antibiotic_coverage AS (${silver_pathogen_antibiotic}),
pathogen_infection_coverage AS (${silver_pathogen_infection}),
system_indicators AS (${silver_system_indicators}),
cta_reporting_status AS (${silver_reporting_status})
