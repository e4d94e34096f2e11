SELECT row_number() OVER (ORDER BY pathogen_name)::INTEGER AS pathogen_id, pathogen_name
FROM (SELECT DISTINCT pathogen_name FROM pathogen_antibiotic_coverage
    WHERE pathogen_name IS NOT NULL)
