SELECT * FROM (${keyed_coverage}) WHERE report_year BETWEEN 2019 AND 2023
