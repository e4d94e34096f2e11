SELECT antibiotic_name, row_number() OVER (ORDER BY antibiotic_name)::INTEGER AS antibiotic_id
FROM (SELECT DISTINCT antibiotic_name FROM pathogen_antibiotic_coverage WHERE antibiotic_name <> '')
