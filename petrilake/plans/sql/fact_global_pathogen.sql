SELECT * FROM (${keyed_pathogens}) WHERE report_year BETWEEN 2019 AND 2023
