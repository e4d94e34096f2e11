WITH updated AS (${updated_landing})
FROM (
    WITH landing_lines AS (FROM updated), ${silver_layer},
    coverage AS (
        SELECT report_year, count(*) AS n, count(DISTINCT geography_id) AS areas,
            ${coverage_measures}
        FROM (${keyed_coverage}) GROUP BY ALL
    ), pathogens AS (
        SELECT report_year, count(*) AS n FROM (${keyed_pathogens}) GROUP BY ALL
    ), resistance AS (
        SELECT report_year, count(*) AS n, avg(rate_median) AS resistance_avg
        FROM (${keyed_resistance}) GROUP BY ALL
    ), capacity AS (
        SELECT report_year, count(*) AS n FROM cta_reporting_status GROUP BY ALL
    ), yearly AS (
        SELECT report_year,
            coalesce(coverage.n, 0) AS coverage_rows, coalesce(pathogens.n, 0) AS pathogen_rows,
            coalesce(resistance.n, 0) AS amr_rows, coalesce(capacity.n, 0) AS capacity_rows,
            coalesce(areas, 0) AS areas, ast_completeness, resistance_avg,
            lag(resistance_avg) OVER (ORDER BY report_year) AS previous_avg
        FROM (SELECT range::INTEGER AS report_year FROM range(2019, 2025))
        LEFT JOIN coverage USING (report_year)
        LEFT JOIN pathogens USING (report_year)
        LEFT JOIN resistance USING (report_year)
        LEFT JOIN capacity USING (report_year)
    )
    SELECT * EXCLUDE (previous_avg), ${change} AS yoy_change FROM yearly
)
