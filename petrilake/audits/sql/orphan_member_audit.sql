WITH lookups (table_name, column_name, dimension, orphan_name, report_year) AS (
    SELECT 'coverage_maps', unnest(['area_name', 'raw_infection_type']),
        unnest(['area', 'infection']), unnest([area_name, raw_infection_type]), report_year
    FROM coverage_maps
    UNION ALL
    SELECT 'pathogen_infection_coverage', unnest(['specimen', 'pathogen_name']),
        unnest(['infection', 'pathogen']), unnest([specimen, pathogen_name]), report_year
    FROM pathogen_infection_coverage
    UNION ALL
    SELECT 'pathogen_antibiotic_coverage', unnest(['specimen', 'pathogen_name', 'antibiotic_name']),
        unnest(['infection', 'pathogen', 'antibiotic']),
        unnest([specimen, pathogen_name, antibiotic_name]), report_year
    FROM pathogen_antibiotic_coverage
), members (dimension, orphan_name) AS (
    SELECT 'area', area_name FROM (${dim_geography})
    UNION ALL SELECT 'infection', raw_infection_type FROM (${dim_infection})
    UNION ALL SELECT 'pathogen', pathogen_name FROM (${dim_pathogen})
    UNION ALL SELECT 'antibiotic', antibiotic_name FROM (${dim_antibiotic})
)
SELECT table_name, column_name, orphan_name, count(*) AS row_count
FROM lookups ANTI JOIN members USING (dimension, orphan_name)
WHERE report_year BETWEEN 2019 AND 2023
GROUP BY ALL
