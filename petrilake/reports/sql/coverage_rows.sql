-- The coverage rows of the reporting window.
SELECT * FROM (${finite_coverage}) WHERE report_year BETWEEN 2019 AND 2023
