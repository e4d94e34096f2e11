WITH stats_tables AS (
    SELECT 'macro_coverage' AS table_name, * FROM macro_coverage
    UNION ALL BY NAME
    SELECT 'pathogen_infection_coverage' AS table_name, * FROM pathogen_infection_coverage
    UNION ALL BY NAME
    SELECT 'pathogen_antibiotic_coverage' AS table_name, * FROM pathogen_antibiotic_coverage
    -- Here and below, a row of nulls keeps an empty table's rules in the result.
    UNION ALL BY NAME
    SELECT unnest(['macro_coverage', 'pathogen_infection_coverage', 'pathogen_antibiotic_coverage'])
        AS table_name
), stats AS (
    SELECT table_name, ctas_reported, ctas_ast_80, total_bcis, total_bcis_ast,
        if(isfinite(COLUMNS('^rate_.*')), COLUMNS('^rate_.*'), NULL) AS '\0'
    FROM stats_tables
), comparisons (table_name, rule_name, results) AS (
    SELECT table_name,
        unnest(['counts_not_negative', 'tested_within_total', 'rates_in_range',
            'quartiles_ordered']),
        unnest([
            [n >= 0 FOR n IN [ctas_reported, ctas_ast_80, total_bcis, total_bcis_ast]],
            [total_bcis_ast <= total_bcis, ctas_ast_80 <= ctas_reported],
            [r BETWEEN 0 AND 100 FOR r IN [rate_min, rate_q1, rate_median, rate_q3, rate_max]],
            [rate_min <= rate_q1, rate_q1 <= rate_median, rate_median <= rate_q3,
                rate_q3 <= rate_max]
        ])
    FROM stats
    UNION ALL
    SELECT 'coverage_maps',
        unnest(['counts_not_negative', 'tested_within_total', 'rates_in_range',
            'densities_not_negative']),
        unnest([
            [total_isolates >= 0, isolates_with_ast >= 0],
            [isolates_with_ast <= total_isolates],
            [ast_result BETWEEN 0 AND 100],
            [bcis_per_million >= 0, isolates_per_million >= 0]
        ])
    FROM (FROM (${finite_coverage}) UNION ALL BY NAME SELECT NULL AS report_year)
    UNION ALL
    SELECT 'cta_reporting_status', unnest(['counts_not_negative', 'funnel_ordered']),
        unnest([
            [n >= 0 FOR n IN [total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast]],
            [reporting_80_ast <= reporting_any_bci, reporting_any_bci <= enrolled_ctas,
                enrolled_ctas <= total_ctas]
        ])
    FROM (FROM cta_reporting_status UNION ALL BY NAME SELECT NULL AS report_year)
)
SELECT table_name, rule_name,
    count(*) FILTER (list_count(results) > 0) AS checked_rows,
    count(*) FILTER (list_contains(results, false)) AS failed_rows
FROM comparisons
GROUP BY table_name, rule_name
