-- The resistance rows of the reporting window that name an antibiotic.
SELECT * FROM (${finite_resistance})
WHERE report_year BETWEEN 2019 AND 2023 AND antibiotic_name <> ''
