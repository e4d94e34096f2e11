WITH both_facts AS (
    SELECT report_year, specimen, pathogen_name, total_bcis AS isolates, NULL::FLOAT AS rate
    FROM pathogen_infection_coverage WHERE report_year BETWEEN 2019 AND 2023
    UNION ALL
    SELECT report_year, specimen, pathogen_name, NULL, rate_median FROM (${resistance_rows})
), cells AS (
    SELECT report_year, raw_infection_type AS specimen, known.pathogen_name,
        sum(isolates)::BIGINT AS isolates, avg(rate) AS resistance_avg
    FROM both_facts
    LEFT JOIN (${dim_infection}) ON both_facts.specimen = raw_infection_type
    LEFT JOIN (${dim_pathogen}) AS known ON both_facts.pathogen_name = known.pathogen_name
    GROUP BY ALL
), density AS (
    SELECT report_year, raw_infection_type, avg(bcis_per_million) AS testing_density
    FROM (${coverage_rows}) GROUP BY ALL
)
SELECT cells.*, testing_density, active_reporting
FROM cells
LEFT JOIN density
    ON cells.report_year = density.report_year AND specimen IS NOT DISTINCT FROM raw_infection_type
LEFT JOIN (${active_reporting_rate}) ON period = cells.report_year::VARCHAR
