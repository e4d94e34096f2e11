WITH profiles AS (
    SELECT pathogen_name,
        count(DISTINCT report_year)::INTEGER AS years_covered,
        count(DISTINCT specimen)::INTEGER AS specimens_covered,
        sum(total_bcis)::BIGINT AS isolates,
        sum(total_bcis_ast) / nullif(sum(total_bcis), 0) AS tested_share,
        sum(ctas_ast_80) / nullif(sum(ctas_reported), 0) AS thorough_area_share
    FROM pathogen_infection_coverage
    WHERE report_year BETWEEN 2019 AND 2023 AND pathogen_name IS NOT NULL
    GROUP BY pathogen_name
), drugs AS (
    SELECT pathogen_name, count(DISTINCT antibiotic_name) AS tested
    FROM (${resistance_rows}) WHERE total_bcis_ast > 0 GROUP BY pathogen_name
)
SELECT profiles.*, coalesce(tested, 0)::INTEGER AS antibiotics_tested
FROM profiles LEFT JOIN drugs USING (pathogen_name)
