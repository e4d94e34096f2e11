SELECT * FROM (${keyed_resistance}) WHERE report_year BETWEEN 2019 AND 2023
