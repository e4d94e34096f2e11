-- The measures of each year of the window, one row per figure, with the rows behind it.
WITH coverage AS (
    SELECT report_year, count(*) AS n, ${coverage_measures} FROM (${coverage_rows}) GROUP BY ALL
), resistance AS (
    SELECT report_year, count(*) AS n, avg(rate_median) AS resistance_avg
    FROM (${resistance_rows}) GROUP BY ALL
), capacity AS (
    SELECT report_year, count(*) AS n,
        sum(reporting_any_bci) / nullif(sum(enrolled_ctas), 0) AS active_reporting
    FROM (${fact_system_capacity}) GROUP BY ALL
), yearly AS (
    SELECT report_year, testing_density, ast_completeness, resistance_avg, active_reporting,
        coalesce(coverage.n, 0) AS areas, coalesce(resistance.n, 0) AS rates,
        coalesce(capacity.n, 0) AS networks, ${score} AS reliability_score,
        lag(resistance_avg) OVER (ORDER BY report_year) AS previous_avg
    FROM (${reporting_years})
    LEFT JOIN coverage USING (report_year)
    LEFT JOIN resistance USING (report_year)
    LEFT JOIN capacity USING (report_year)
)
SELECT report_year,
    unnest(['testing_density', 'ast_completeness', 'reliability_score', 'resistance_avg',
        'yoy_change', 'strict_trend', 'active_reporting']) AS measure,
    unnest([areas, areas, areas, rates, rates, areas + rates, networks]) AS row_count,
    unnest([testing_density, ast_completeness, reliability_score, resistance_avg, ${change},
        if(reliability_score >= 40, resistance_avg, NULL), active_reporting]) AS figure
FROM yearly
