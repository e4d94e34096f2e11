WITH points AS (
    SELECT * EXCLUDE (rate_median), avg(rate_median) AS rate FROM (${series_rows}) GROUP BY ALL
), fitted AS (
    SELECT specimen, pathogen_name, antibiotic_name, count(*)::INTEGER AS years_used,
        regr_slope(rate, report_year) AS gradient,
        avg(rate) + gradient * (2024 - avg(report_year)) AS projected
    FROM points
    GROUP BY specimen, pathogen_name, antibiotic_name
    HAVING count(*) >= 3
)
SELECT specimen, pathogen_name, antibiotic_name, years_used,
    if(abs(gradient) < 0.0001, 0, gradient) AS slope,
    least(greatest(projected, 0), 100) AS forecast_2024
FROM fitted
