WITH rates AS (${resistance_rows}),
coverage AS (
    SELECT period, first_year, last_year, ${coverage_measures}
    FROM (${periods}) LEFT JOIN (${coverage_rows}) ON report_year BETWEEN first_year AND last_year
    GROUP BY ALL
), measured AS (
    SELECT *,
        (SELECT avg(rate_median) FROM rates WHERE report_year BETWEEN first_year AND last_year)
            AS resistance_avg,
        (SELECT avg(rate_median) FROM rates WHERE report_year = last_year - 1) AS previous_avg,
        ${score} AS reliability_score
    FROM coverage JOIN (${active_reporting_rate}) USING (period)
)
SELECT period, testing_density, ast_completeness, active_reporting, resistance_avg,
    ${change} AS yoy_change,
    reliability_score, if(reliability_score < 40, NULL, resistance_avg) AS strict_trend
FROM measured
