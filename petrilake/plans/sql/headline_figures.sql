-- The headline measures of a refresh, one row per figure.
SELECT report_year, raw_infection_type,
    unnest(['coverage_rows', 'pathogen_rows', 'amr_rows', 'testing_density', 'ast_completeness',
        'resistance_avg', 'active_reporting', 'reliability_score']) AS measure,
    unnest([coverage_rows, pathogen_rows, amr_rows, testing_density, ast_completeness,
        resistance_avg, active_reporting, reliability_score]) AS figure
FROM (${lakehouse_full_refresh})
