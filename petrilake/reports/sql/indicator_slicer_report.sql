WITH indicators AS (
    SELECT grouping(indicator_name) = 0 AS by_indicator, indicator_name,
        sum(percentage) FILTER (status = 'Available' AND isfinite(percentage)) / 100
            AS implementation_score
    FROM system_indicators GROUP BY ROLLUP (indicator_name)
), cells AS (
    SELECT grouping(report_year) = 0 AS by_year, grouping(raw_infection_type) = 0 AS by_infection,
        report_year, raw_infection_type, avg(rate_median) AS resistance_avg, ${coverage_measures}
    FROM (
        FROM (${reporting_years}), (SELECT infection_id FROM (${dim_infection}) UNION SELECT NULL)
        UNION ALL BY NAME FROM (${fact_country_coverage})
        UNION ALL BY NAME FROM (${fact_global_amr})
    )
    LEFT JOIN (${dim_infection}) USING (infection_id)
    GROUP BY CUBE (report_year, raw_infection_type)
)
SELECT by_indicator, by_year, by_infection, indicator_name, report_year, raw_infection_type,
    implementation_score, resistance_avg,
    40 * coalesce(implementation_score, 0) + 40 * coalesce(ast_completeness, 0)
        + 20 * least(coalesce(testing_density, 0) / 500, 1) AS reliability_score,
    if(reliability_score >= 40, resistance_avg, NULL) AS strict_trend
FROM indicators, cells
