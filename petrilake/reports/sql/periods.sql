-- Each year of the window and their total, with the years that they span.
SELECT report_year::VARCHAR AS period, report_year AS first_year, report_year AS last_year
FROM (${reporting_years})
UNION ALL
SELECT 'total', 2019, 2023
