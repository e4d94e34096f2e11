SELECT * FROM cta_reporting_status WHERE report_year BETWEEN 2019 AND 2023
