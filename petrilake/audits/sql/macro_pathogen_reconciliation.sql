WITH stated AS (
    SELECT report_year, specimen, total_bcis AS by_summary FROM macro_coverage
    UNION ALL BY NAME
    SELECT report_year, specimen, total_bcis AS by_pathogen FROM pathogen_infection_coverage
    UNION ALL BY NAME
    SELECT report_year, raw_infection_type AS specimen, total_isolates AS by_area FROM coverage_maps
)
SELECT report_year, specimen, sum(by_summary)::BIGINT AS macro_total,
    sum(by_pathogen)::BIGINT AS pathogen_total, sum(by_area)::BIGINT AS area_total,
    pathogen_total - macro_total AS pathogen_difference, area_total - macro_total AS area_difference
FROM stated
WHERE report_year BETWEEN 2019 AND 2023
GROUP BY report_year, specimen
