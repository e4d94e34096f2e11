WITH grid AS (
    SELECT specimen, unnest(range(2019, 2024))::INTEGER AS report_year
    FROM (SELECT raw_infection_type AS specimen FROM coverage_maps UNION SELECT NULL)
), rates AS (
    SELECT raw_infection_type, report_year, avg(rate_median) AS resistance_avg
    FROM (${resistance_rows}) LEFT JOIN (${dim_infection}) ON specimen = raw_infection_type
    GROUP BY ALL
), coverage AS (
    SELECT raw_infection_type, report_year, ${coverage_measures}
    FROM (${coverage_rows}) GROUP BY ALL
), scored AS (
    SELECT specimen, grid.report_year, resistance_avg, ${score} AS reliability_score
    FROM grid
    LEFT JOIN rates ON specimen IS NOT DISTINCT FROM rates.raw_infection_type
        AND grid.report_year = rates.report_year
    LEFT JOIN coverage ON specimen IS NOT DISTINCT FROM coverage.raw_infection_type
        AND grid.report_year = coverage.report_year
)
SELECT *, if(reliability_score < 40, NULL, resistance_avg) AS strict_trend FROM scored
