WITH possible_coverage AS (
    SELECT * FROM (${finite_coverage})
    WHERE (
        isolates_with_ast BETWEEN 0 AND total_isolates AND total_isolates >= 0
        AND ast_result BETWEEN 0 AND 100 AND bcis_per_million >= 0 AND isolates_per_million >= 0
    ) IS NOT FALSE
), possible_resistance AS (
    SELECT * FROM (${finite_resistance})
    WHERE (
        total_bcis_ast BETWEEN 0 AND total_bcis AND total_bcis >= 0
        AND ctas_ast_80 BETWEEN 0 AND ctas_reported AND ctas_reported >= 0
        AND least(rate_min, rate_q1, rate_median, rate_q3, rate_max) >= 0
        AND greatest(rate_min, rate_q1, rate_median, rate_q3, rate_max) <= 100
        AND rate_q1 BETWEEN rate_min AND rate_median AND rate_q3 BETWEEN rate_median AND rate_max
    ) IS NOT FALSE
), possible_reporting AS (
    SELECT * FROM cta_reporting_status
    WHERE (
        least(total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast) >= 0
        AND reporting_any_bci BETWEEN reporting_80_ast AND enrolled_ctas
        AND enrolled_ctas <= total_ctas
    ) IS NOT FALSE
), screened AS (
    WITH coverage_maps AS (FROM possible_coverage),
    pathogen_antibiotic_coverage AS (FROM possible_resistance),
    cta_reporting_status AS (FROM possible_reporting)
    SELECT * FROM (${yearly_measures})
)
SELECT report_year, measure, loaded.row_count,
    loaded.row_count - coalesce(screened.row_count, 0) AS impossible_rows,
    loaded.figure AS as_loaded, screened.figure AS screened
FROM (${yearly_measures}) AS loaded LEFT JOIN screened USING (report_year, measure)
