SELECT file_path, line_no, family,
    CASE
        WHEN cell_count < width THEN 'too_few_cells'
        WHEN cell_count > width THEN 'too_many_cells'
        WHEN bool_or(number IS NULL AND cell NOT IN ('', 'NA', '-')) THEN 'bad_number'
        WHEN bool_or(column_name = 'report_year' AND number IS NULL) THEN 'no_year'
        WHEN family = 'maps' AND name_year IS NULL THEN 'no_year'
    END AS fault,
    line_text
FROM (${number_cells})
GROUP BY file_path, line_no, family, line_text, name_year, cell_count, width
HAVING fault IS NOT NULL
