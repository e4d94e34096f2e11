SELECT file_path, family, name_year, nullif(name_specimen, '') AS name_category,
    count(*) AS line_count,
    if(family = 'other', NULL, count(*) FILTER (outcome = 'kept')) AS data_lines
FROM (${classified_lines})
GROUP BY file_path, family, name_year, name_specimen
