-- The control totals of the star schema for the years in chosen_years.
WITH tables AS (
    SELECT unnest(['dim_year', 'dim_geography', 'dim_infection', 'dim_pathogen', 'dim_antibiotic',
        'fact_country_coverage', 'fact_global_pathogen', 'fact_global_amr', 'fact_system_capacity',
        'fact_current_indicators']) AS table_name
), cells (table_name, ints, floats, texts) AS (
    SELECT 'fact_current_indicators', [cta_count], [if(isfinite(percentage), percentage, NULL)],
        [indicator_name, status]
    FROM system_indicators
    UNION ALL SELECT 'dim_year', [report_year], [], [] FROM chosen_years
    UNION ALL SELECT 'dim_geography', [geography_id], [], [area_name] FROM (${dim_geography})
    UNION ALL SELECT 'dim_infection', [infection_id], [], [raw_infection_type]
    FROM (${dim_infection})
    UNION ALL SELECT 'dim_pathogen', [pathogen_id], [], [pathogen_name] FROM (${dim_pathogen})
    UNION ALL SELECT 'dim_antibiotic', [antibiotic_id], [], [antibiotic_name]
    FROM (${dim_antibiotic})
    UNION ALL
    SELECT 'fact_country_coverage',
        [report_year, geography_id, infection_id, total_isolates, isolates_with_ast],
        [bcis_per_million, isolates_per_million, ast_result], []
    FROM (${keyed_coverage}) JOIN chosen_years USING (report_year)
    UNION ALL
    SELECT 'fact_global_pathogen',
        [report_year, infection_id, pathogen_id, ctas_reported, ctas_ast_80, total_bcis,
            total_bcis_ast],
        [rate_median], []
    FROM (${keyed_pathogens}) JOIN chosen_years USING (report_year)
    UNION ALL
    SELECT 'fact_global_amr',
        [report_year, infection_id, pathogen_id, antibiotic_id, total_bcis, total_bcis_ast],
        [rate_min, rate_q1, rate_median, rate_q3, rate_max], []
    FROM (${keyed_resistance}) JOIN chosen_years USING (report_year)
    UNION ALL
    SELECT 'fact_system_capacity',
        [report_year, total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast], [], []
    FROM cta_reporting_status JOIN chosen_years USING (report_year)
)
SELECT * EXCLUDE (text_chars) FROM (${control_totals})
